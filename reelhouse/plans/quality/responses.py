"""Completeness and schema drift checks for API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelhouse.functions.json_values import get_json_type, members, cast_variant
from reelhouse.functions.values import distinct_non_null
from reelhouse.operators.joins import lookup_join, repartition_if_small
from reelhouse.operators.ranking import first_per_key, add_exclusive_running_aggregate
from reelhouse.schemas import MOVIES
from reelhouse.scratch import materialize, materialize_with_metrics
from reelhouse.sources.responses import latest_fetch_ordering, parse_responses


def find_missing_page_ranges(responses: DataFrame) -> DataFrame:
    """Return the missing page ranges for each run, up to the highest page of any run."""
    responses_by_page = parse_responses(responses.filter("page >= 1"), MOVIES).groupBy(
        "run_date", "page"
    )
    pages, metrics = materialize_with_metrics(
        responses_by_page.agg(
            F.bool_or(F.isnull("reason")).alias("landed"),
            F.count_distinct("response_id").alias("n_responses"),
        ),
        "pages",
        highest=F.max("page"),
    )
    # A landed page terminates each range, so add a sentinel page to close each run's last range.
    sentinel_page = F.lit((metrics["highest"] or 0) + 1)
    runs = responses.select("run_date").distinct()
    pages = pages.union(runs.select("run_date", sentinel_page, F.lit(True), F.lit(0)))

    with_landed_page = pages.withColumn(
        "landed_page", F.when(F.col("landed"), F.col("page"))
    )
    with_previous_landed = add_exclusive_running_aggregate(
        with_landed_page, ["run_date"], "page", "landed_page", "max"
    )
    page_ranges = with_previous_landed.groupBy(
        "run_date", (F.col("before") + 1).alias("first_page")
    ).agg(
        (F.max("page") - 1).alias("last_page"),
        F.sum(F.when(F.col("landed"), 0).otherwise(F.col("n_responses"))).alias(
            "n_failed"
        ),
    )
    n_pages = (F.col("last_page") - F.col("first_page") + 1).alias("n_pages")
    return page_ranges.select(
        "run_date", "first_page", "last_page", n_pages, "n_failed"
    ).filter("n_pages > 0")


def find_movies_lost_to_refetch(responses: DataFrame) -> DataFrame:
    """Return movies that a run fetched but didn't land because a refetch of the page omits them.

    The list can change during pagination, so these movies are missing from the snapshot even
    though they were trending.
    """

    def extract_movie_id(record: Column) -> Column:
        return cast_variant(F.try_variant_get(record, "$.id", "variant"), LongType())

    parsed = parse_responses(repartition_if_small(responses, "response_id"), MOVIES)
    ids = F.transform("records", extract_movie_id).alias("ids")
    fetches = parsed.select("run_date", "page", "response_id", "fetched_at", ids)
    valid_fetches = materialize(
        fetches.dropDuplicates(["response_id"]), "fetches"
    ).dropna(subset="ids")
    latest_fetches = first_per_key(
        valid_fetches, ["run_date", "page"], latest_fetch_ordering()
    )
    latest_fetches = latest_fetches.select("response_id", F.lit(True).alias("won"))
    flagged_fetches = valid_fetches.join(latest_fetches, "response_id", "left")

    fetched_movies = flagged_fetches.withColumn(
        "id", F.explode(distinct_non_null("ids"))
    )
    movies = fetched_movies.groupBy("run_date", "id").agg(
        F.min("page").alias("first_page"),
        F.count("*").alias("n_responses"),
        F.count("won").alias("n_landed"),
    )
    return movies.filter("n_landed = 0").drop("n_landed")


def profile_field_types(responses: DataFrame) -> DataFrame:
    """Count records per run, field and JSON type, including records where the field is absent."""
    parsed = parse_responses(responses.dropDuplicates(["response_id"]), MOVIES)
    records = parsed.select(
        "run_date", F.explode(F.transform("records", members)).alias("record")
    )
    entries = F.map_entries(
        F.transform_values("record", lambda _, value: get_json_type(value))
    )
    # Append a null entry per record to get the total record count in the same pass.
    field_types = records.select("run_date", F.inline(F.array_append(entries, None)))
    counts = field_types.toDF("run_date", "field", "json_type").groupBy(
        "run_date", "field", "json_type"
    )
    counts = materialize(counts.agg(F.count("*").alias("n_records")), "member-types")

    run_totals = counts.filter(F.isnull("field")).select(
        "run_date", F.col("n_records").alias("total")
    )
    run_dates = run_totals.select(F.collect_list("run_date")).scalar()
    fields = counts.filter(F.isnotnull("field")).groupBy("field")
    fields = fields.agg(
        F.min("run_date").alias("first_seen"),
        F.collect_list(F.struct("run_date", "json_type", "n_records")).alias("seen"),
    )
    field_runs = fields.withColumn("runs", run_dates).withColumn(
        "run_date", F.explode("runs")
    )
    field_runs = lookup_join(field_runs, run_totals, ["run_date"])

    observed_types = F.filter(
        "seen", lambda entry: entry["run_date"] == F.col("run_date")
    )
    n_absent = F.aggregate(
        observed_types, F.col("total"), lambda acc, entry: acc - entry["n_records"]
    )
    absent_entry = F.struct(
        "run_date", F.lit("absent").alias("json_type"), n_absent.alias("n_records")
    )
    profile = field_runs.select(
        "field",
        "first_seen",
        "total",
        F.inline(F.array_append(observed_types, absent_entry)),
    )
    share = (F.col("n_records") / F.col("total")).alias("share")
    return profile.filter("n_records > 0").select(
        "run_date", "field", "json_type", "n_records", share, "first_seen"
    )
