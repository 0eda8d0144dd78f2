"""Streaming aggregates over dated snapshot records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from reelhouse.operators.joins import broadcast_if_small
from reelhouse.plans.etl.current_state import RECORD_KEY
from reelhouse.plans.history.listings import LISTING_KEY
from reelhouse.plans.history.timelines import peak_popularity_aggregates
from reelhouse.schemas import schema
from reelhouse.scratch import materialize
from reelhouse.sources.keyed_table import KeyedTable
from reelhouse.sources.lake import Lake
from reelhouse.streaming.job import StreamJob, deduplicate_stream

WINDOW_DAYS = 28


class MovieActivity(StreamJob):
    """Maintains running trending-list aggregates per movie; each batch upserts the changed rows."""

    name = "movie_activity"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        table_schema = schema(
            id=LongType(),
            first_date=DateType(),
            last_date=DateType(),
            n_snapshots=IntegerType(),
            n_records=LongType(),
            peak_popularity=DoubleType(),
            peak_date=DateType(),
        )
        self.table = KeyedTable(lake, f"streamed/{self.name}", table_schema, ["id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = stream.dropna(subset=LISTING_KEY).select(
            *RECORD_KEY, *LISTING_KEY, "popularity"
        )
        by_movie = deduplicate_stream(records, RECORD_KEY).groupBy("id")
        return by_movie.agg(
            F.min("extract_date").alias("first_date"),
            F.max("extract_date").alias("last_date"),
            F.size(F.collect_set("extract_date")).alias("n_snapshots"),
            F.count("*").alias("n_records"),
            *peak_popularity_aggregates(),
        )

    def apply(self, batch: DataFrame) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read()


class GenreCounts(StreamJob):
    """Counts distinct (date, movie, genre) mentions in four-week windows that start on Mondays."""

    name = "genre_counts"

    def __init__(self, lake: Lake, genres: DataFrame):
        super().__init__(lake)
        self.names = materialize(
            genres.select(F.col("id").alias("genre_id"), "name"), "genres"
        )
        table_schema = schema(
            window_start=DateType(),
            window_end=DateType(),
            genre_id=LongType(),
            name=StringType(),
            n_mentions=LongType(),
        )
        self.table = KeyedTable(
            lake, f"streamed/{self.name}", table_schema, ["window_start", "genre_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        mentions = stream.select(
            *LISTING_KEY, F.explode("genre_ids").alias("genre_id")
        ).dropna()
        next_monday = F.next_day("extract_date", "Mon")
        window_starts = F.array(
            *[F.date_sub(next_monday, days) for days in range(7, WINDOW_DAYS + 1, 7)]
        )
        deduplicated = deduplicate_stream(mentions, mentions.columns)
        windowed = deduplicated.withColumn("window_start", F.explode(window_starts))
        counts = windowed.groupBy("window_start", "genre_id").agg(
            F.count("*").alias("n_mentions")
        )
        return counts.withColumn("window_end", F.date_add("window_start", WINDOW_DAYS))

    def apply(self, batch: DataFrame) -> None:
        self.table.upsert(
            batch.join(broadcast_if_small(self.names), "genre_id", "left")
        )

    def read(self) -> DataFrame:
        return self.table.read()
