"""Helpers for replaying a stored table in arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3


def split_into_arrival_batches(
    df: DataFrame, timestamp_col: str, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split `df` into at most `num_batches` batches of roughly equal size, earliest first."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.select(
            F.percentile_approx(F.unix_micros(timestamp_col), percentiles)
        ).first()[0]
        or []
    )
    batches = []
    for cutoff in sorted(set(cutoffs)):
        in_batch = F.col(timestamp_col) <= F.timestamp_micros(F.lit(cutoff))
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch)
    return [*batches, df]


def get_latest_date(df: DataFrame, date_col: str) -> dt.date:
    """Return the latest date in the data, so a replay's run date doesn't depend on the clock."""
    return df.select(F.max(date_col)).first()[0] or dt.date(1970, 1, 1)
