"""Resolve arrays of ids to arrays of names using a lookup table."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.scratch import materialize
from reelhouse.settings import INLINE_ENTRIES

# Spark map lookups are linear scans, so a map larger than this is slower than a join.
_MAX_MAP_ENTRIES = 1024


def resolve_ids(
    df: DataFrame,
    ids_col: str,
    lookup_df: DataFrame,
    output_col: str,
    edition: str | None = None,
) -> DataFrame:
    """Add `output_col` with the names for the id array `ids_col`, preserving order and duplicates.

    Null ids, unknown ids and null names are skipped, and the result is never null. The lookup
    table has one row per `id`, or per `id` and `edition`, a column present on both sides.
    A small lookup table is inlined into the query plan to avoid shuffling `df`.
    """
    edition_key = F.col(edition).cast("string") if edition else F.lit("")
    entries = lookup_df.dropna(subset=["id", "name"])
    entries = entries.select(edition_key.alias("_edition"), "id", "name")

    if (maps := _try_collect_maps(entries)) is not None:
        literal = F.from_json(
            F.lit(json.dumps(maps)), "map<string, map<string, string>>"
        )
        name_by_id = F.try_element_at(
            literal.cast("map<string, map<bigint, string>>"), edition_key
        )
        names = F.array_compact(
            F.transform(ids_col, lambda x: F.try_element_at(name_by_id, x))
        )
        resolved = df.withColumn(output_col, names)
    else:
        resolved = _resolve_by_join(
            df.withColumn("_edition", edition_key), ids_col, entries, output_col
        )
    return resolved.select(
        *df.columns, F.coalesce(output_col, F.array()).alias(output_col)
    )


def _try_collect_maps(entries: DataFrame) -> dict[str, dict[int, str]] | None:
    limit = INLINE_ENTRIES.of(entries.sparkSession)
    rows = entries.take(limit + 1)
    maps = defaultdict(dict)
    for edition, key, name in rows:
        maps[edition][key] = name
    can_inline = len(rows) <= limit and all(
        len(m) <= _MAX_MAP_ENTRIES for m in maps.values()
    )
    return maps if can_inline else None


def _resolve_by_join(
    df: DataFrame, ids_col: str, entries: DataFrame, output_col: str
) -> DataFrame:
    """Resolve each distinct id array once and join the results back to `df`."""
    df = materialize(df, "unresolved")
    id_lists = materialize(df.select("_edition", ids_col).distinct(), "id-lists")
    exploded = id_lists.select("*", F.posexplode(ids_col).alias("place", "id"))
    joined = lookup_join(
        exploded, materialize(entries, "dictionary"), ["_edition", "id"]
    )
    ordered_names = F.sort_array(F.collect_list(F.struct("place", "name")))["name"]
    name_lists = materialize(
        joined.groupBy(id_lists.columns).agg(ordered_names.alias(output_col)),
        "name-lists",
    )
    return lookup_join(df, name_lists, ["_edition", ids_col], "left")
