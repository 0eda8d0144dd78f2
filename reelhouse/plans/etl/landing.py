"""Landing job: convert each run's API responses into one dated raw snapshot."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from reelhouse.operators.joins import lookup_join, repartition_if_small
from reelhouse.operators.ranking import first_per_key, add_exclusive_running_aggregate
from reelhouse.schemas import MOVIE_RESPONSE_SCHEMA, Feed, schema
from reelhouse.scratch import materialize, temporary_tables
from reelhouse.session import run_concurrently
from reelhouse.sources.lake import Lake, quarantine_folder
from reelhouse.sources.responses import latest_fetch_ordering, parse_responses
from reelhouse.sources.snapshots import retire_landed_snapshots, write_snapshots

log = logging.getLogger(__name__)

PAGE_KEY = ["run_date", "page"]
REJECTED_RESPONSE_SCHEMA = schema(
    MOVIE_RESPONSE_SCHEMA, reason=StringType(), recovered=BooleanType()
)


@dataclass(frozen=True)
class LandingReport:
    n_records: int
    n_unusable_responses: int


def land_responses(responses: DataFrame, root: str, feed: Feed) -> LandingReport:
    """Land the latest valid response for each page and quarantine all invalid responses.

    Records keep all their fields. Each run with records overwrites only the snapshot for its date,
    so `responses` must contain every response for the runs it covers. If a run's valid pages are
    all empty, its landed snapshot is removed and any archived snapshot is left unchanged.
    """
    lake = Lake(responses.sparkSession, root)
    with temporary_tables(lake.spark):
        classified = classify_responses(responses, feed)
        n_records, n_rejected, _ = run_concurrently(
            lake.spark,
            lambda: write_snapshots(lake, feed, _number_records(classified)),
            lambda: _write_rejects(lake, feed, classified),
            lambda: retire_landed_snapshots(lake, feed, _find_empty_runs(classified)),
        )
    log.info(
        "%s: landed %d records, set %d responses aside",
        feed.name,
        n_records,
        n_rejected,
    )
    return LandingReport(n_records, n_rejected)


def quarantine_responses(responses: DataFrame, root: str, feed: Feed) -> int:
    """Quarantine invalid responses and return their count, without landing any records."""
    lake = Lake(responses.sparkSession, root)
    with temporary_tables(lake.spark):
        return _write_rejects(
            lake, feed, classify_responses(responses, feed, keep_records=False)
        )


def read_quarantined_responses(lake: Lake, feed: Feed) -> DataFrame:
    """Read invalid responses with their bodies, a `reason`, and whether a retry `recovered` them."""
    return lake.read_partitions(
        quarantine_folder(f"{feed.name}_responses"), REJECTED_RESPONSE_SCHEMA
    )


def classify_responses(
    responses: DataFrame, feed: Feed, keep_records: bool = True
) -> DataFrame:
    """Parse once and return each page's latest valid response plus all distinct invalid ones."""
    is_invalid = F.isnotnull("reason")
    parsed = parse_responses(
        repartition_if_small(responses, "response_id"), feed
    ).withColumns(
        {
            "body": F.when(is_invalid, F.col("body")),
            "reject_id": F.when(is_invalid, F.col("response_id")),
            "n_records": F.array_size("records"),
            "records": F.transform("records", lambda record: F.to_json(record)),
        }
    )
    deduplicated = first_per_key(
        parsed, [*PAGE_KEY, "reject_id"], latest_fetch_ordering()
    )
    return materialize(
        deduplicated if keep_records else deduplicated.drop("records"), "responses"
    )


def _find_empty_runs(classified: DataFrame) -> list[dt.date]:
    runs = (
        classified.filter(F.isnull("reason"))
        .groupBy("run_date")
        .agg(F.max("n_records").alias("n"))
    )
    return runs.filter("n = 0").toArrow()["run_date"].to_pylist()


def _number_records(classified: DataFrame) -> DataFrame:
    pages = classified.filter(F.isnull("reason")).select(
        *PAGE_KEY, "n_records", "records"
    )
    with_offsets = add_exclusive_running_aggregate(
        pages, ["run_date"], "page", "n_records", "sum"
    )
    records = with_offsets.select(
        "run_date", "before", F.posexplode("records").alias("slot", "json")
    )
    return records.select(
        "run_date", F.expr("before + slot + 1").alias("entry_no"), "json"
    )


def _write_rejects(lake: Lake, feed: Feed, classified: DataFrame) -> int:
    landed_pages = classified.filter(F.isnull("reason")).select(
        *PAGE_KEY, F.lit(True).alias("landed")
    )
    rejects = lookup_join(
        classified.filter(F.isnotnull("reason")), landed_pages, PAGE_KEY, "left"
    ).withColumns(
        {
            "recovered": F.isnotnull("landed"),
            "page": F.when(F.lit(feed.paged), F.col("page")),
        }
    )
    folder = quarantine_folder(f"{feed.name}_responses")
    return lake.write_partitions(
        folder, rejects.select(*REJECTED_RESPONSE_SCHEMA.names), by="run_date"
    )
