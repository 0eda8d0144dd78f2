"""Base class for checkpointed streaming jobs that idempotently merge batches into a keyed table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelhouse.scratch import temporary_tables
from reelhouse.session import apply_required_settings, overridden
from reelhouse.sources.lake import Lake

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that merges micro-batches into the lake.

    Spark replays an incomplete batch on restart, so `apply` must be idempotent. No job sets a
    watermark because late data is always accepted, so state is unbounded and stored on disk.
    """

    name: str

    def __init__(self, lake: Lake):
        self.lake = lake

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations; aggregations emit the rows updated by each batch."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Merge one micro-batch of prepared rows into the target table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the target table as of the last completed batch."""

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        `every` is the trigger interval; without it, the query stops once all available input is
        processed. The Spark `settings` apply only to this query.
        """
        apply_required_settings(stream.sparkSession)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option(
            "checkpointLocation", self.lake.path(f"checkpoints/{self.name}")
        )
        with overridden(
            stream.sparkSession, {**ROCKSDB_STATE_CONFIG, **(settings or {})}
        ):
            return writer.foreachBatch(self._on_batch).start()

    def _on_batch(self, batch: DataFrame, _batch_id: int) -> None:
        with temporary_tables(self.lake.spark):
            self.apply(batch)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row to arrive for each key. Rows with the same key must be identical.

    Spark's stateful deduplication has no map-side aggregation, so duplicates are first removed
    within each Arrow batch. This keeps a hot key from overloading one task after the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
