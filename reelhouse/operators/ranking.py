"""Top-k selection, ranking and running aggregates that spread large groups across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import coalesce_splits, lookup_join
from reelhouse.scratch import materialize

Columns = Sequence[Column | str]

_BLOCK_BITS = 14
# Number of log-scale histogram bins per factor of e.
_BINS_PER_FOLD = 256
# Maps each running aggregate to its aggregate function and a function to merge partial results.
_RUNNING_AGGREGATES = {"sum": (F.sum, lambda a, b: a + b), "max": (F.max, F.greatest)}


def top_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, k: int, keep_ties: bool = False
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `place`.

    Spark also applies the limit before the shuffle, so each map task emits at most `k` rows for
    a hot key, plus ties if `keep_ties` is set.
    """
    rank_expr = F.rank() if keep_ties else F.row_number()
    rank = rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. Hot keys are reduced map-side."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_number", row_number)
        .filter(F.col("_number") == 1)
        .drop("_number")
    )


def top_rows(df: DataFrame, key: str, order_by: Columns, n: int) -> DataFrame:
    """Return the global top `n` rows, breaking ties by the lower unique `key`.

    Only sort keys are ranked, in one heap per coalesced partition, so the final merge stays small.
    """
    top_keys = coalesce_splits(df).orderBy(*order_by, key).limit(n).select(key)
    return df.join(top_keys, key, "left_semi")


def top_per_group_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Return each group's top `k` rows by descending `value_col`, with ties, ranked in `place`.

    Distinct values are ranked instead of rows, so even a very large tie stays spread across tasks.
    """
    top_values = top_per_group(
        df.groupBy(*keys, value_col).count(), keys, [F.desc(value_col)], k
    )
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("place"))
    ranked_df = top_values.select(
        *keys, value_col, (running_count - F.col("count") + 1).alias("place")
    )
    top_ranks = ranked_df.filter(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("int")
    )
    return lookup_join(df, materialize(top_ranks, "places"), [*keys, value_col])


def add_exclusive_running_aggregate(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str, how: str
) -> DataFrame:
    """Add `before`: the sum or max of non-negative `value_col` over a group's preceding rows, or 0.

    `position_col` holds integers that are unique within the group. Blocks of positions are
    aggregated separately, and only the block totals are accumulated across the group.
    """
    aggregate, combine = _RUNNING_AGGREGATES[how]

    def aggregate_preceding(
        column: str, partition_by: list[str], order_by: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        total = aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(total, F.lit(0))

    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", F.shiftright(position_col, _BLOCK_BITS))
    totals = blocked_df.groupBy(*block_keys).agg(aggregate(value_col).alias("_total"))
    offsets = totals.select(
        *block_keys,
        aggregate_preceding("_total", list(keys), "_block").alias("_carried"),
    )
    running_value = combine(
        F.col("_carried"), aggregate_preceding(value_col, block_keys, position_col)
    )
    return (
        blocked_df.join(offsets, block_keys)
        .withColumn("before", running_value)
        .drop("_block", "_carried")
    )


def get_row_positions(scan: DataFrame, key: str) -> DataFrame:
    """Return (key, position), numbering a Parquet directory's rows from 1 by file name and index.

    Only the per-file row counts go through a single partition.
    """
    df = scan.select(key, "_metadata.file_name", "_metadata.row_index")
    offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    offsets = materialize(
        df.groupBy("file_name").count().withColumn("before", offset), "files"
    )
    joined_df = lookup_join(df, offsets, ["file_name"], frequency="count")
    return joined_df.select(key, F.expr("before + row_index + 1").alias("position"))


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of each group's non-null values without sorting whole groups.

    A fine-grained histogram locates the median bins, and only their distinct values are sorted.
    """
    signed_log = F.signum(value_col) * F.log1p(F.abs(value_col))
    counts = df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    counts = materialize(
        counts.withColumn("_bin", F.rint(signed_log * _BINS_PER_FOLD)), "values"
    )
    bins = counts.groupBy(*keys, "_bin").agg(F.sum("count").alias("_size"))

    # The surplus is the cumulative count minus the remaining count; it crosses zero at the median.
    window = Window.partitionBy(*keys)
    bin_surplus = 2 * F.sum("_size").over(window.orderBy("_bin")) - F.sum("_size").over(
        window
    )
    bins = bins.withColumn("_after", bin_surplus).withColumn(
        "_before", F.expr("_after - 2 * _size")
    )
    candidates = counts.join(
        bins.filter("_before <= 0 AND _after >= 0"), [*keys, "_bin"]
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )
    candidates = candidates.withColumn("_surplus", F.col("_before") + 2 * running_count)
    lower = F.min(F.when(F.col("_surplus") >= 0, F.col(value_col)))
    upper = F.min(F.when(F.col("_surplus") > 0, F.col(value_col)))
    return candidates.groupBy(*keys).agg((lower / 2 + upper / 2).alias("median"))
