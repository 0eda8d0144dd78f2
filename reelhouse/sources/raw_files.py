"""Discover raw snapshot files and read them as JSON Lines or multiline JSON."""

from __future__ import annotations

import datetime as dt
import fnmatch
import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reelhouse.schemas import Feed, schema
from reelhouse.sources.files import literally
from reelhouse.sources.lake import STAGING_SUFFIX, RAW_ZONE, Lake

CORRUPT_RECORD_COLUMN = "_unreadable"

_PART_FILE_PATTERN = re.compile(r"/part-\d+-[^/]*\.txt$")
_ROWS_PER_TASK = 1 << 33


def list_snapshot_names(
    lake: Lake, feed: Feed, dates: Collection[dt.date] | None = None
) -> list[str]:
    """Return sorted raw snapshot names, including a staged one only if its original is absent."""
    existing_names = lake.files.names_in(lake.path(RAW_ZONE))
    date_patterns = ["*"] if dates is None else {f"{date:%Y%m%d}" for date in dates}
    patterns = [
        f"{feed.file_stem}_{date_pattern}.json{suffix}"
        for date_pattern in date_patterns
        for suffix in ("", STAGING_SUFFIX)
    ]
    matched_names = {
        name for pattern in patterns for name in fnmatch.filter(existing_names, pattern)
    }
    return sorted(matched_names - {name + STAGING_SUFFIX for name in matched_names})


def open_snapshots(
    lake: Lake, snapshot_names: Collection[str], read_schema: StructType, **options: str
) -> list[DataFrame]:
    """Return one DataFrame per format present: JSON Lines and multiline JSON arrays.

    Malformed JSON is returned in `CORRUPT_RECORD_COLUMN`. Raises `FileNotFoundError` for a
    directory that this library only partially wrote.
    """
    paths = [lake.path(f"{RAW_ZONE}/{name}") for name in snapshot_names]
    complete_paths = [path for path in paths if lake.files.is_complete(path)]
    remaining_files = _list_files(lake.spark, sorted(set(paths) - set(complete_paths)))
    part_files = set(filter(_PART_FILE_PATTERN.search, remaining_files))
    for folder in {file.rpartition("/")[0] for file in part_files}:
        if not lake.files.is_complete(folder):
            raise FileNotFoundError(f"{folder} is incomplete; land it again")
    multiline_files = _find_multiline_array_files(
        lake.spark, sorted(set(remaining_files) - part_files)
    )
    jsonl_paths = (
        complete_paths + sorted(set(remaining_files) - set(multiline_files))
        if multiline_files
        else paths
    )

    def read_json(files: list[str], multiline: bool) -> DataFrame:
        reader = lake.spark.read.options(recursiveFileLookup=True, **options)
        reader = reader.options(
            multiLine=multiline, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
        )
        return reader.json(
            [*map(literally, files)],
            schema(read_schema, **{CORRUPT_RECORD_COLUMN: StringType()}),
        )

    return [
        read_json(*read_args)
        for read_args in ((jsonl_paths, False), (multiline_files, True))
        if read_args[0]
    ]


def position_in_file() -> Column:
    """Return a monotonically increasing position within a file, even if split across tasks."""
    return (
        F.col("_metadata.file_block_start")
        + F.monotonically_increasing_id() % _ROWS_PER_TASK
    )


def _normalize_file_url(url: str) -> str:
    """Decode and normalize a URL, since Spark uses both `:/` and `:///` when there is no host."""
    return unquote(url).replace(":///", ":/", 1)


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text([*map(literally, paths)], recursiveFileLookup=True)


def _list_files(spark: SparkSession, paths: list[str]) -> list[str]:
    return (
        [*map(_normalize_file_url, _read_lines(spark, paths).inputFiles())]
        if paths
        else []
    )


def _find_multiline_array_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Return the files whose first line only opens an array and whose last line only closes one."""
    if not files:
        return []
    opens_array = F.col("value").rlike(r"\A\s*\[")
    closes_array = F.col("value").rlike(r"\]\s*\z")
    lines_df = _read_lines(spark, files).filter(F.col("value").rlike(r"\S"))
    lines_df = lines_df.withColumns(
        {"file": F.col("_metadata.file_path"), "at": position_in_file()}
    )
    is_multiline = F.min_by(opens_array & ~closes_array, "at") & F.max_by(
        closes_array & ~opens_array, "at"
    )
    multiline_files_df = (
        lines_df.groupBy("file").agg(is_multiline.alias("spans")).filter("spans")
    )
    return [*map(_normalize_file_url, multiline_files_df.toArrow()["file"].to_pylist())]
