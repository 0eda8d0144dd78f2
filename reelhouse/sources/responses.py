"""Parse and validate API response bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.json_values import parse_json_strict
from reelhouse.functions.text import is_blank
from reelhouse.schemas import Feed
from reelhouse.session import apply_required_settings

_JSON_WHITE_SPACE = " \t\r\n"


def parse_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Add `records` (array<variant>) to valid responses and a rejection `reason` to invalid ones.

    A response is valid if its body is a JSON object containing the feed's array. The HTTP status
    is unreliable and is ignored. Unpaginated feeds are assigned page 1. Supports streaming input.
    """
    apply_required_settings(responses_df.sparkSession)
    rejection_reason = (
        F.when(is_blank("body", _JSON_WHITE_SPACE), "empty")
        .when(F.isnull("document"), "malformed")
        .when(F.isnull("records"), "no_array")
    )
    records = F.try_variant_get("document", f"$.{feed.array_member}", "array<variant>")
    return (
        (
            responses_df
            if feed.paged
            else responses_df.withColumn("page", F.lit(1).cast("long"))
        )
        .withColumn("document", parse_json_strict(F.col("body")))
        .withColumn("records", records)
        .withColumn("reason", rejection_reason)
        .drop("document")
    )


def latest_fetch_ordering() -> list[Column]:
    """Return ascending sort keys that order by latest fetch, then by highest response ID."""
    return [
        F.bitwise_not(F.unix_micros("fetched_at")).alias("age"),
        F.bitwise_not("response_id").alias("seniority"),
    ]
