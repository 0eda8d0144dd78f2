"""General helpers for numbers, arrays and comparisons."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` references it, even inside lambdas."""
    return F.transform(F.array(value), body)[0]


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above all other values."""
    return F.nanvl(number, F.lit(None))


def popularity_sort_keys() -> list[Column]:
    """Return ascending sort keys for descending popularity, with null and NaN tied for last."""
    popularity = nan_to_null("popularity")
    return [
        popularity.isNull().alias("unrated"),
        F.coalesce(0.0 - popularity, F.lit(0.0)).alias("obscurity"),
    ]


def hash_columns(*columns: Column | str) -> Column:
    """Compute a 128-bit hash to use as a compact deduplication key for wide values."""
    return F.struct(
        F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")
    )


def find_differing_fields(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Return the names of `fields` that differ between two structs, using null-safe equality."""
    return F.array_compact(
        F.array(*[F.when(~left[name].eqNullSafe(right[name]), name) for name in fields])
    )


def distinct_non_null(array: Column | str) -> Column:
    return F.array_distinct(F.array_compact(array))


def squared_norm(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm. A zero vector is returned unchanged."""

    def normalize(norm: Column) -> Column:
        return F.when(norm > 0, F.transform(vector, lambda x: x / norm)).otherwise(
            vector
        )

    return let(F.sqrt(squared_norm(vector)), normalize)
