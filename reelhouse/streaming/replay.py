"""Replay stored rows through a streaming job to simulate live input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.scratch import new_scratch_path
from reelhouse.sources.arrivals import split_into_arrival_batches
from reelhouse.streaming.job import StreamJob

ROWS_PER_PARTITION = 1_000_000


def replay(job: StreamJob, df: DataFrame, arrival_time_col: str) -> None:
    """Feed `df` to the job in batches, restarting it from its checkpoint for each batch."""
    spark = df.sparkSession
    input_path = new_scratch_path(spark, "inbox")
    # A stream's shuffle partition count is fixed on its first run, so size it for the full input.
    n_partitions = max(
        df.count() // ROWS_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    settings = {"spark.sql.shuffle.partitions": str(n_partitions)}
    for batch in split_into_arrival_batches(df, arrival_time_col):
        batch.write.mode("append").parquet(input_path)
        stream = spark.readStream.schema(df.schema).parquet(input_path)
        job.start(stream, settings=settings).awaitTermination()
