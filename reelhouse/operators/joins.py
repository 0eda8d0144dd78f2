"""Skew-aware joins, for data where one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize, stored_bytes
from reelhouse.settings import BROADCAST_BYTES, FREQUENT_KEYS, HOT_KEYS, TASK_BYTES

# Below this many bytes per core, a scan has too few splits to keep the cluster busy.
_BYTES_PER_BUSY_CORE = 4 << 20
_BYTES_PER_LONG_TASK = 1 << 30
# A key is salted once it exceeds 1 / _SHARES_PER_TASK of an average task's rows.
_SHARES_PER_TASK = 4


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table, and so any subset, is small enough to broadcast."""
    return 0 < stored_bytes(df) <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if is_broadcastable(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Inner or left join to a materialized lookup table with one or very few rows per key.

    A small table is broadcast. Otherwise, hot keys are salted by source partition ID to spread
    their rows across tasks. `frequency` names a column of `lookup_df` holding each key's
    frequency. If it is given, `df` is evaluated only once; if not, an extra pass counts the keys
    first.
    """
    keys = list(keys)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    key_counts = lookup_df if frequency else df.groupBy(*keys).count()
    hot_keys = _find_hot_keys(key_counts, keys, frequency or "count")
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        is_hot = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
        return (
            side.join(hot_keys, is_hot, "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys.columns)
        )

    salted_df = add_salt(df, F.spark_partition_id() % n_salts)
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(key_counts: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Find keys, including null, above a fixed share of the total, which bounds their number."""
    spark = key_counts.sparkSession
    max_hot_keys = min(
        HOT_KEYS.of(spark), _SHARES_PER_TASK * get_shuffle_parallelism(spark)
    )
    threshold = key_counts.select(
        F.greatest(F.sum(count_col) / max_hot_keys, F.lit(1))
    ).scalar()
    key_cols = [F.col(key).alias(f"_hot_{key}") for key in keys]
    salt_counts = key_counts.select(
        *key_cols, F.ceil(F.col(count_col) / threshold).cast("int").alias("_n_salts")
    )
    return F.broadcast(materialize(salt_counts.filter("_n_salts > 1"), "hot-keys"))


def partial_broadcast_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    frequency: str,
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join`, for heavily skewed keys such as words. Reads `df` twice.

    A bounded number of the most frequent keys is broadcast. Their rows keep their partitioning,
    so a downstream aggregation can combine them map-side. Only the remaining rows are shuffled by
    key, and none of those keys is hot.
    """
    return join_split_lookup(df, *split_by_frequency(lookup_df, frequency), keys, how)


def split_by_frequency(
    df: DataFrame, frequency: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split a table into broadcastable frequent rows and the rest (None if the table is small)."""
    if is_broadcastable(df):
        return df, None
    key_count = F.coalesce(frequency, F.lit(0))
    top_counts = df.select(key_count.alias("uses")).orderBy(F.desc("uses"))
    top_counts = top_counts.limit(FREQUENT_KEYS.of(df.sparkSession) + 1)
    cutoff = top_counts.agg(F.min("uses")).first()[0] or 0
    return materialize(df.filter(key_count > cutoff), "frequent-keys"), df.filter(
        key_count <= cutoff
    )


def join_split_lookup(
    df: DataFrame,
    frequent_df: DataFrame,
    rare_df: DataFrame | None,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Inner or left join to a lookup table that was split by `split_by_frequency`."""
    keys = list(keys)
    if rare_df is None:
        return df.join(F.broadcast(frequent_df), keys, how)
    unmatched_df = df.join(F.broadcast(frequent_df.select(*keys)), keys, "left_anti")
    return safe_union_by_name(
        df.join(F.broadcast(frequent_df), keys), unmatched_df.join(rare_df, keys, how)
    )


def join_batch(
    batch: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Left or left anti join a batch to a materialized table that may be far larger.

    A small batch's keys are broadcast to filter the table scan, so the full table is not shuffled.
    """
    keys = list(keys)
    if not is_broadcastable(table):
        batch = materialize(batch, "batch")
        table = table.join(broadcast_if_small(batch.select(*keys)), keys, "left_semi")
    return batch.join(table, keys, how)


def split_into_tiles(
    df: DataFrame,
    keys: Sequence[str],
    size: Column,
    capacity: int,
    drop_one_sided: bool = False,
) -> DataFrame:
    """Split groups into tiles so that each probe-target pair in a group shares exactly one `part`.

    Rows have an `id` and the flags `is_probe` and `is_target`. A side whose total `size` exceeds
    `capacity` is hashed into buckets by id, and each pair of buckets forms a tile. With
    `drop_one_sided`, groups with no probes or no targets are dropped before they are shuffled.
    """
    keys = list(keys)

    def count_buckets(flag: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(flag), size)) / capacity)

    grids = df.groupBy(*keys).agg(
        count_buckets("is_probe").alias("_p"), count_buckets("is_target").alias("_t")
    )
    grids = grids.withColumn("_parts", F.col("_p") * F.col("_t"))
    grids = materialize(
        grids.filter(F.col("_parts") > (0 if drop_one_sided else 1)), "grids"
    )
    joined_df = lookup_join(
        df, grids, keys, "inner" if drop_one_sided else "left", "_parts"
    )

    n_cols = F.coalesce("_t", F.lit(1))
    n_rows = F.coalesce("_p", F.lit(1))
    grid_row = F.pmod(F.xxhash64("id"), n_rows)
    grid_col = F.pmod(F.xxhash64("id"), n_cols)
    tiled_df = explode_roles(
        joined_df,
        "part",
        as_probe=F.sequence(grid_row * n_cols, (grid_row + 1) * n_cols - 1),
        as_target=F.sequence(grid_col, n_rows * n_cols - 1, n_cols),
    )
    return tiled_df.drop("_p", "_t", "_parts")


def explode_roles(
    df: DataFrame, output_col: str, as_probe: Column, as_target: Column
) -> DataFrame:
    """Explode each row over the union of its roles' arrays, setting the role flags per value."""
    arrays_df = df.withColumns(
        {
            "_probing": F.when(F.col("is_probe"), as_probe).otherwise(F.array()),
            "_offered": F.when(F.col("is_target"), as_target).otherwise(F.array()),
        }
    )
    roles = {
        "is_probe": F.array_contains("_probing", F.col(output_col)),
        "is_target": F.array_contains("_offered", F.col(output_col)),
    }
    exploded_df = arrays_df.withColumn(
        output_col, F.explode(F.array_union("_probing", "_offered"))
    )
    return exploded_df.withColumns(roles).drop("_probing", "_offered")


def repartition_if_small(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work; leave a large one as is."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    is_small = (
        0 < len(scan.inputFiles()) < cores
        and stored_bytes(scan) < cores * _BYTES_PER_BUSY_CORE
    )
    return scan.repartition(cores, key) if is_small else scan


def coalesce_splits(scan: DataFrame) -> DataFrame:
    """Coalesce input splits, as far as data size allows, for a step with fixed output per task."""
    n_partitions = stored_bytes(scan) // _BYTES_PER_LONG_TASK
    return scan.coalesce(max(n_partitions, get_shuffle_parallelism(scan.sparkSession)))


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce a compute-heavy step's small input."""
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *keys)


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], expansion_factor: int
) -> DataFrame:
    """Repartition so tasks sort in memory, assuming `expansion_factor` times the on-disk size."""
    spark = df.sparkSession
    n_partitions = stored_bytes(df) * expansion_factor // TASK_BYTES.of(spark)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > get_shuffle_parallelism(spark)
        else df.repartition(*keys)
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)
