"""Configurable limits on broadcast and task sizes.

Each limit is a Spark setting, and none affects query results. Exceeding a limit switches to another
execution strategy, except for `MAX_FIELDS` and `MAX_STOP_WORDS`, which raise an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum on-disk size for broadcasting a table instead of shuffling it.
BROADCAST_BYTES = Limit("spark.reelhouse.broadcastBytes", 16 << 20)
# Maximum number of hot keys to salt when joining to a table that is too large to broadcast.
HOT_KEYS = Limit("spark.reelhouse.hotKeys", 20_000)
# Number of such a table's most referenced rows to broadcast, so matching rows avoid a shuffle.
FREQUENT_KEYS = Limit("spark.reelhouse.frequentKeys", 100_000)
# Maximum dictionary entries for resolving names with an inline lookup instead of a join.
INLINE_ENTRIES = Limit("spark.reelhouse.inlineEntries", 20_000)
# Maximum vectors and non-zero entries for broadcasting one side of a similarity search.
BROADCAST_VECTORS = Limit("spark.reelhouse.shortListVectors", 50_000)
BROADCAST_ENTRIES = Limit("spark.reelhouse.shortListEntries", 6 << 20)
# Maximum vector entries per side in one similarity task; larger groups are split into tiles.
# A block in an exact sparse search holds about four times as many.
TILE_ENTRIES = Limit("spark.reelhouse.tileEntries", 1 << 19)
# Sparse vectors with at least this many entries use brute force, as bounds prune few candidates.
LONG_VECTOR_ENTRIES = Limit("spark.reelhouse.longVectorEntries", 128)
# Estimated bytes per task at which a shuffle that fans out its input gets more partitions.
TASK_BYTES = Limit("spark.reelhouse.taskBytes", 192 << 20)
# Maximum number of undeclared fields across movie records; each becomes a column.
MAX_FIELDS = Limit("spark.reelhouse.maxMembers", 1000)
# Maximum number of stop words, which are inlined in the query plan.
MAX_STOP_WORDS = Limit("spark.reelhouse.maxStopWords", 100_000)
