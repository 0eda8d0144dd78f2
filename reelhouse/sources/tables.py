"""Read a directory of input tables, one `<name>.parquet` each, using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse import schemas
from reelhouse.functions.stop_words import StopWords
from reelhouse.operators.joins import repartition_if_small
from reelhouse.session import run_concurrently
from reelhouse.sources.lake import Lake
from reelhouse.sources.snapshots import add_extract_date, restore_snapshots
from reelhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class InputTables:
    spark: SparkSession
    folder: str

    @cached_property
    def movie_responses(self) -> DataFrame:
        """One row per API response for a page of trending movies."""
        return self._read("movie_pages", schemas.MOVIE_RESPONSE_SCHEMA)

    @cached_property
    def genre_responses(self) -> DataFrame:
        """One row per API response for the genre list."""
        return self._read("genre_pages", schemas.GENRE_RESPONSE_SCHEMA)

    @cached_property
    def movie_records(self) -> DataFrame:
        """One row per raw movie snapshot record, with `extract_date` from its source path."""
        return add_extract_date(
            self._read("movie_snapshots", schemas.MOVIE_ARCHIVE_SCHEMA)
        )

    @cached_property
    def genre_records(self) -> DataFrame:
        """One row per raw genre snapshot record, with `extract_date` from its source path."""
        return add_extract_date(
            self._read("genre_snapshots", schemas.GENRE_ARCHIVE_SCHEMA)
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """The warehouse's movie table."""
        return self._read("movie_catalog", schemas.MOVIE_CATALOG_SCHEMA)

    @cached_property
    def spread_catalog(self) -> DataFrame:
        """The catalog, repartitioned if small so that text processing uses all cores."""
        return repartition_if_small(self.catalog, "id")

    @cached_property
    def stop_words(self) -> StopWords:
        return StopWords.from_table(self._read("stop_words", schemas.STOP_WORD_SCHEMA))

    @cached_property
    def embeddings(self) -> DataFrame:
        """Precomputed dense vectors, read in their stored precision."""
        return self.spark.read.parquet(self._path("embeddings")).select(
            "vec_id", "embedding"
        )

    def restore_archive(self, lake: Lake) -> Lake:
        """Restore the archived snapshots of both feeds to the lake's raw zone."""
        run_concurrently(
            self.spark,
            lambda: restore_snapshots(lake, schemas.MOVIES, self.movie_records),
            lambda: restore_snapshots(lake, schemas.GENRES, self.genre_records),
        )
        return lake

    def warehouse_with_catalog(self) -> Warehouse:
        """Create a temporary warehouse with the catalog as its movie table, without copying it."""
        warehouse = Warehouse.temporary(self.spark)
        warehouse.attach(
            schemas.MOVIES.table,
            self._path("movie_catalog"),
            schemas.MOVIE_CATALOG_SCHEMA,
        )
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
