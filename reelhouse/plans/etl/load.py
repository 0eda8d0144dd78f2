"""Load job: fully refresh warehouse tables from one run's transformed folders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from reelhouse.functions.dates import validate_run_date
from reelhouse.schemas import GENRES, MOVIES, Feed
from reelhouse.session import run_concurrently
from reelhouse.sources.lake import Lake, transformed_folder
from reelhouse.sources.warehouse import ConnectorOptions, open_warehouse


def load(
    spark: SparkSession,
    *,
    root: str,
    namespace: str,
    run_date: dt.date | str,
    feeds: Sequence[Feed] = (MOVIES, GENRES),
    outside: ConnectorOptions | None = None,
) -> None:
    """Create or replace each feed's table. If any folder is incomplete, no table is modified.

    Tables are written to the session catalog, or to the external warehouse configured by `outside`.
    """
    lake = Lake(spark, root)
    warehouse = open_warehouse(spark, namespace, outside)
    run_date = validate_run_date(run_date)
    dfs_by_table = {
        feed.table: lake.read(transformed_folder(feed, run_date)) for feed in feeds
    }
    run_concurrently(
        spark, *[partial(warehouse.replace, *item) for item in dfs_by_table.items()]
    )
