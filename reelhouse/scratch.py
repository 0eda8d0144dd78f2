"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage, outlives any executor, can be read column by column and has a known
size, which is what decides whether it may be broadcast. Everything lies in one uniquely named
folder that this process creates and removes when it ends.
"""

from __future__ import annotations

import atexit
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelhouse.sources.files import FileSystem

_MAX_FILES_TO_STAT = 4

_process_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch directory."""
    return f"{_scope.get() or _get_process_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_columns), prefix),
        observation.get,
    )


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of the input files, or of their directories if there are many files."""
    files = [unquote(url) for url in df.inputFiles()]
    paths = files if len(files) <= _MAX_FILES_TO_STAT else _input_folders(df)
    return sum(FileSystem(df.sparkSession, path).size(path) for path in paths)


def read_in_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Re-read an entire materialized table, or a union of such tables, in another session."""
    return spark.read.schema(df.schema).parquet(*_input_folders(df))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit."""
    folder = new_scratch_path(spark, "step")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        FileSystem(spark, folder).discard(folder)


def _input_folders(df: DataFrame) -> set[str]:
    return {unquote(url).rpartition("/")[0] for url in df.inputFiles()}


def _get_process_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _process_folders:
        folder = f"{checkpoint_dir}/reelhouse-{uuid4().hex}"
        atexit.register(_discard_at_exit, FileSystem(spark, folder), folder)
        _process_folders[checkpoint_dir] = folder
    return _process_folders[checkpoint_dir]


def _discard_at_exit(files: FileSystem, folder: str) -> None:
    with suppress(Py4JError, OSError):
        files.discard(folder)
