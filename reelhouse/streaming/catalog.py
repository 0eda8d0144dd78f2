"""Streaming jobs that update the movie table and the recommendations for new movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.stop_words import StopWords
from reelhouse.operators.joins import join_batch
from reelhouse.operators.unions import empty_dataframe
from reelhouse.plans.etl.current_state import (
    RECORD_KEY,
    movie_record_ordering,
    clean_movies,
    get_latest_movie_records,
)
from reelhouse.plans.etl.upsert import MergedCatalog
from reelhouse.plans.features.documents import tokenize_ascii
from reelhouse.plans.recommend.catalog import CatalogIndex
from reelhouse.plans.recommend.picks import PICKS, one_row_per_pick, with_picks
from reelhouse.schemas import MOVIE_ARCHIVE_SCHEMA, schema
from reelhouse.scratch import materialize
from reelhouse.session import run_concurrently
from reelhouse.sources.keyed_table import KeyedTable, set_aside
from reelhouse.sources.lake import Lake
from reelhouse.sources.snapshots import add_extract_date
from reelhouse.sources.warehouse import Warehouse
from reelhouse.streaming.job import StreamJob

STREAMED_WITHOUT_ID = "streamed_movies_without_id"


class UpsertCatalog(StreamJob):
    """Upserts each batch into the warehouse movie table and quarantines records with a null id."""

    name = "merged_catalog"

    def __init__(self, lake: Lake, warehouse: Warehouse, genres: DataFrame):
        super().__init__(lake)
        self.warehouse = warehouse
        self.genres = materialize(genres, "genres")
        self.catalog = MergedCatalog(lake)

    def apply(self, batch: DataFrame) -> None:
        null_id_records = batch.filter(F.isnull("id"))
        run_concurrently(
            self.lake.spark,
            lambda: self.catalog.merge(batch, self.genres),
            lambda: set_aside(
                self.lake, STREAMED_WITHOUT_ID, null_id_records, RECORD_KEY
            ),
        )
        self.catalog.publish(self.warehouse)

    def read(self) -> DataFrame:
        return self.catalog.read()


class RecommendNewMovies(StreamJob):
    """Computes recommendations for movies not in the catalog, using the index stored in the lake.

    A movie is rescored only when a record with higher precedence arrives.
    """

    name = "arrival_recommendations"

    def __init__(
        self, lake: Lake, catalog: DataFrame, genres: DataFrame, stop_words: StopWords
    ):
        super().__init__(lake)
        self.index = CatalogIndex.load(lake)
        self.known_ids = catalog.select("id")
        self.genres = materialize(genres, "genres")
        self.stop_words = stop_words
        ranked = self._ranked(
            add_extract_date(empty_dataframe(lake.spark, MOVIE_ARCHIVE_SCHEMA))
        )
        table_schema = schema(ranked.select("id", "precedence").schema, picks=PICKS)
        self.table = KeyedTable(lake, f"streamed/{self.name}", table_schema, ["id"])

    def apply(self, batch: DataFrame) -> None:
        new_movies = join_batch(
            self._ranked(batch), self.known_ids, ["id"], "left_anti"
        )
        movies = clean_movies(self.table.improvements(new_movies), self.genres)
        documents = tokenize_ascii(movies, self.stop_words).select(
            "id", "precedence", "terms"
        )
        documents = materialize(documents, "arrivals")
        self.table.upsert(with_picks(documents, self.index.recommend_for(documents)))

    def read(self) -> DataFrame:
        return one_row_per_pick(self.table.read())

    @staticmethod
    def _ranked(records: DataFrame) -> DataFrame:
        precedence = F.struct(*movie_record_ordering())
        return get_latest_movie_records(records).withColumn("precedence", precedence)
