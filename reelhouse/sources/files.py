"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates a `_SUCCESS` marker on completion."""
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode("overwrite").option(success_marker_option, "true")


def literally(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_complete(self, folder: str) -> bool:
        """Return whether the directory contains a `_SUCCESS` marker."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def mark(self, folder: str, marker: str) -> None:
        self._files.create(self._path(f"{folder}/{marker}")).close()

    def mark_complete(self, folder: str) -> None:
        self.mark(folder, SUCCESS_MARKER)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def parquet_relation(self, folder: str) -> str:
        """Return the Spark SQL table reference for a Parquet directory."""
        return f"parquet.`{literally(self.absolute(folder)).replace('`', '``')}`"

    def url_path(self, path: str) -> str:
        """Return the URL-encoded absolute path, as it appears in Spark's file URLs."""
        return self._files.makeQualified(self._path(path)).toUri().getRawPath()

    def move(self, source: str, target: str) -> None:
        """Move a directory to `target`, which must not already exist."""
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), target_path
        ):
            raise OSError(f"could not move {source} to {target}")

    def discard(self, temp_dir: str) -> None:
        """Recursively delete a uniquely named temp directory created by the caller in this run."""
        self._files.delete(self._path(temp_dir), True)
