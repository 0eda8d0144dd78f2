"""Retention job: remove superseded records from expired raw snapshots.

Every transform rereads the whole archive, but only uses an old snapshot's records if they are
still the latest for their movie. Retaining only those leaves the movie table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.etl.current_state import RECORD_KEY, get_latest_movie_records
from reelhouse.schemas import MOVIES
from reelhouse.scratch import materialize, materialize_with_metrics
from reelhouse.sources.lake import Lake, raw_folder
from reelhouse.sources.snapshots import (
    read_records,
    read_snapshots,
    rewrite_snapshots,
    list_snapshot_dates,
)

RETENTION_DAYS = 90


def get_retention_cutoff(lake: Lake, keep_days: int = RETENTION_DAYS) -> dt.date:
    """Return the date before which snapshots expire, relative to the latest snapshot, not today."""
    if keep_days < 0:
        raise ValueError("the days to keep can't be negative")
    latest_date = max(list_snapshot_dates(lake, MOVIES), default=dt.date.min)
    return dt.date.fromordinal(max(latest_date.toordinal() - keep_days, 1))


def prune_archive(
    spark: SparkSession, *, root: str, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Remove superseded records from expired snapshots; return (source_file, n_kept, n_removed).

    Retained records keep all their fields, their file name and their entry number. Each snapshot
    is replaced as a whole, so an interrupted run loses no data and a retry completes it. Undated
    files never expire.
    """
    lake = Lake(spark, root)
    records = read_snapshots(lake, MOVIES).select(
        *RECORD_KEY, "extract_date", "id", "popularity"
    )
    records = materialize(records.dropDuplicates(RECORD_KEY), "records")
    latest_keys = materialize(
        get_latest_movie_records(records).select(*RECORD_KEY), "best-records"
    )

    is_expired = F.col("extract_date") < F.lit(get_retention_cutoff(lake, keep_days))
    should_remove = is_expired.eqNullSafe(True) & F.isnull("is_best")
    file_records = records.join(
        latest_keys.withColumn("is_best", F.lit(True)), RECORD_KEY, "left"
    )
    file_records = file_records.groupBy("source_file", "extract_date")
    report, metrics = materialize_with_metrics(
        file_records.agg(
            F.count_if(~should_remove).alias("n_kept"),
            F.count_if(should_remove).alias("n_removed"),
        ),
        "pruning",
        shrinking=F.collect_set(
            F.when(F.col("n_removed") > 0, F.expr("string(extract_date)"))
        ),
        staying=F.collect_set(
            F.when(F.col("n_kept") > 0, F.expr("string(extract_date)"))
        ),
    )
    dates_to_prune, retained_dates = (
        {*map(dt.date.fromisoformat, metrics[name])}
        for name in ("shrinking", "staying")
    )

    retained_records = read_records(lake, MOVIES, dates_to_prune & retained_dates).join(
        latest_keys, RECORD_KEY, "left_semi"
    )
    rewrite_snapshots(lake, MOVIES, retained_records)
    for date in dates_to_prune - retained_dates:
        lake.retire(raw_folder(MOVIES, date))
    return report.drop("extract_date")
