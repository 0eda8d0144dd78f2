"""Data lake access. Datasets are stored in dated directories under one storage root.

raw/<feed>_yyyyMMdd.json                             records as received from the API
transformed/<feed>_yyyyMMdd.parquet                  current state as of a run
analysis/movie_recommendations_top3_yyyyMMdd.parquet recommendations produced by a run
quarantine/<kind>/run_date=yyyy-MM-dd                data rejected by a run
superseded/<folder>-<id>                             replaced directories, retained until expiry
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial
from itertools import groupby
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.operators.unions import empty_dataframe
from reelhouse.schemas import Feed
from reelhouse.scratch import new_scratch_path
from reelhouse.session import run_concurrently
from reelhouse.sources.files import FileSystem, overwrite_writer

RAW_ZONE = "raw"
# A fully written directory keeps this suffix until the one it replaces has been moved.
STAGING_SUFFIX = ".next"


def raw_folder(feed: Feed, date: dt.date | Column) -> str | Column:
    return _dated_path(f"{RAW_ZONE}/{feed.file_stem}", date, "json")


def transformed_folder(feed: Feed, date: dt.date | Column) -> str | Column:
    return _dated_path(f"transformed/{feed.file_stem}", date, "parquet")


def recommendations_folder(date: dt.date) -> str:
    return _dated_path("analysis/movie_recommendations_top3", date, "parquet")


def quarantine_folder(kind: str, run_date: dt.date | None = None) -> str:
    return f"quarantine/{kind}" + (f"/run_date={run_date:%Y-%m-%d}" if run_date else "")


def _dated_path(stem: str, date: dt.date | Column, extension: str) -> str | Column:
    if isinstance(date, Column):
        return F.concat(
            F.lit(f"{stem}_"), F.date_format(date, "yyyyMMdd"), F.lit(f".{extension}")
        )
    return f"{stem}_{date.year:04}{date:%m%d}.{extension}"


def _path_depth(escaped_folder: str) -> int:
    return unquote(escaped_folder).count("/")


class Lake:
    """Reads and writes datasets at paths relative to the storage root."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("a storage root is required")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in scratch storage for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def is_complete(self, folder: str) -> bool:
        return self.files.is_complete(self.path(folder))

    def read(self, folder: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet directory, raising `FileNotFoundError` if it is missing or incomplete."""
        if not self.is_complete(folder):
            raise FileNotFoundError(f"{self.path(folder)} is missing or incomplete")
        return self.spark.read.load(self.path(folder), "parquet", schema)

    def write(
        self, folder: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Overwrite a Parquet directory and return the number of rows written."""
        observation = Observation()
        writer = overwrite_writer(df.observe(observation, F.count("*").alias("n")))
        writer.partitionBy(*partition_by).parquet(self.path(folder))
        return observation.get["n"]

    def store(self, folder: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet directory and return a DataFrame that reads it back."""
        self.write(folder, df)
        return self.read(folder, df.schema)

    def read_partitions(self, folder: str, schema: StructType) -> DataFrame:
        """Read a partitioned table, or return an empty DataFrame if it doesn't exist yet."""
        if not self.files.exists(self.path(folder)):
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(folder))
            .select(*schema.names)
        )

    def write_partitions(self, folder: str, df: DataFrame, by: str) -> int:
        """Overwrite only the partitions present in `df` and return the number of rows written."""
        observation = Observation()
        rebalanced_df = df.hint("rebalance", by).observe(
            observation, F.count("*").alias("n")
        )
        writer = overwrite_writer(rebalanced_df).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(by).parquet(self.path(folder))
        return observation.get["n"]

    def write_folders(
        self, df: DataFrame, file_format: str, marker: str | None = None
    ) -> int:
        """Overwrite each directory in the `folder` column and return the number of rows written.

        A single job writes all directories to staging, then each is moved to its final path. A
        large directory is written by every task that holds its rows. If `marker` is set, a marker
        file with that name is added to each directory.
        """
        staging_dir = self.path(f"_staging-{uuid4().hex}")
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n"))
        try:
            observed_df.write.partitionBy("folder").save(staging_dir, file_format)
            partition_names = [
                name
                for name in self.files.names_in(staging_dir)
                if name.startswith("folder=")
            ]
            # Parent directories must be published before their subdirectories.
            for _, names_at_depth in groupby(
                sorted(partition_names, key=_path_depth), _path_depth
            ):
                publish_steps = [
                    partial(self._publish, staging_dir, name, marker)
                    for name in names_at_depth
                ]
                run_concurrently(self.spark, *publish_steps)
        finally:
            self.files.discard(staging_dir)
        return observation.get["n"]

    def retire(self, folder: str) -> None:
        """Soft-delete a directory by moving it to `superseded/`."""
        self._finish_swap(folder)
        self._set_aside(folder)

    def _publish(
        self, staging_dir: str, partition_name: str, marker: str | None
    ) -> None:
        """Publish a staged directory by renaming, so a complete old or new copy always exists."""
        staged_path = f"{staging_dir}/{partition_name}"
        folder = unquote(partition_name.removeprefix("folder="))
        if marker:
            self.files.mark(staged_path, marker)
        self._finish_swap(folder)
        if self.files.exists(self.path(folder)):
            self._move_in(staged_path, folder + STAGING_SUFFIX)
            self._finish_swap(folder)
        else:
            self._move_in(staged_path, folder)

    def _move_in(self, staged_path: str, folder: str) -> None:
        self.files.move(staged_path, self.path(folder))
        self.files.mark_complete(self.path(folder))

    def _finish_swap(self, folder: str) -> None:
        if self.is_complete(folder + STAGING_SUFFIX):
            self._set_aside(folder)
            self.files.move(self.path(folder + STAGING_SUFFIX), self.path(folder))
        else:
            self._set_aside(folder + STAGING_SUFFIX)

    def _set_aside(self, folder: str) -> None:
        if self.files.exists(self.path(folder)):
            self.files.move(
                self.path(folder), self.path(f"superseded/{folder}-{uuid4().hex[:12]}")
            )
