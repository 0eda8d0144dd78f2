"""Streaming jobs over paginated movie API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    TimestampType,
    VariantType,
)

from reelhouse.functions.json_values import cast_variant
from reelhouse.plans.etl.landing import PAGE_KEY, classify_responses
from reelhouse.schemas import MOVIE_RESPONSE_SCHEMA, MOVIES, schema
from reelhouse.session import run_concurrently
from reelhouse.sources.keyed_table import KeyedTable, quarantine_table
from reelhouse.sources.lake import Lake
from reelhouse.sources.responses import latest_fetch_ordering, parse_responses
from reelhouse.streaming.job import StreamJob, deduplicate_stream

TOO_MANY_REQUESTS = 429


class LandResponses(StreamJob):
    """Keeps the latest valid fetch of each page and quarantines invalid responses.

    Each page is stored as one row with all its records as JSON, so a newer fetch replaces the
    entire page even if it has fewer records.
    """

    name = "landed_pages"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        page_schema = schema(
            run_date=DateType(),
            page=LongType(),
            response_id=LongType(),
            records=ArrayType(StringType()),
            precedence=schema(age=LongType(), seniority=LongType()),
        )
        reject_schema = schema(MOVIE_RESPONSE_SCHEMA, reason=StringType())
        self.pages = KeyedTable(
            lake, f"streamed/{self.name}", page_schema, PAGE_KEY, ["run_date"]
        )
        self.rejects = quarantine_table(
            lake, "streamed_responses", reject_schema, ["response_id"]
        )

    def apply(self, batch: DataFrame) -> None:
        classified = classify_responses(batch, MOVIES).withColumn(
            "precedence", F.struct(*latest_fetch_ordering())
        )
        run_concurrently(
            self.lake.spark,
            lambda: self.pages.upsert(
                self.pages.improvements(classified.filter(F.isnull("reason")))
            ),
            lambda: self.rejects.upsert(classified.filter(F.isnotnull("reason"))),
        )

    def read(self) -> DataFrame:
        """Return one row per record, with its page position (`slot`) and its schema fields."""
        exploded = self.pages.read().select(
            *PAGE_KEY, "response_id", F.posexplode("records")
        )
        variant_schema = schema(**{name: VariantType() for name in MOVIES.record.names})
        records = exploded.withColumn(
            "record", F.parse_json("col").try_cast(variant_schema)
        )
        fields = [
            cast_variant(records.record[f.name], f.dataType).alias(f.name)
            for f in MOVIES.record
        ]
        return records.select(
            *PAGE_KEY, (F.col("pos") + 1).alias("slot"), "response_id", *fields
        )


class FetchHealth(StreamJob):
    """Counts responses, throttled requests, failures and records per 10-minute fetch window."""

    name = "fetch_health"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        count_fields = {name: LongType() for name in self._counts()}
        table_schema = schema(window_start=TimestampType(), **count_fields)
        self.table = KeyedTable(
            lake, f"streamed/{self.name}", table_schema, ["window_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        responses = parse_responses(stream, MOVIES).select(
            "response_id",
            "fetched_at",
            "http_status",
            F.array_size("records").alias("length"),
        )
        deduplicated = deduplicate_stream(responses, ["response_id"])
        by_window = deduplicated.groupBy(F.window("fetched_at", "10 minutes"))
        counts = by_window.agg(
            *[expr.alias(name) for name, expr in self._counts().items()]
        )
        return counts.withColumn("window_start", F.col("window.start"))

    def apply(self, batch: DataFrame) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _counts() -> dict[str, Column]:
        return {
            "n_responses": F.count("*"),
            "n_throttled": F.count_if(F.col("http_status") == TOO_MANY_REQUESTS),
            "n_unusable": F.count_if(F.isnull("length")),
            "n_records": F.sum(F.coalesce("length", F.lit(0))),
        }
