"""Query registry. Each query takes a session and an input directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.etl import queries as etl
from reelhouse.plans.features import queries as features
from reelhouse.plans.history import queries as history
from reelhouse.plans.models import queries as models
from reelhouse.plans.quality import queries as quality
from reelhouse.plans.recommend import queries as recommend
from reelhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (etl, quality, history, features, recommend, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}
