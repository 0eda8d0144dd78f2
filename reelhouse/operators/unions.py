"""Helpers for DataFrame unions and empty DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.session import apply_required_settings


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def safe_union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union by name. The result is safe to join even if all inputs share a partitioning key."""
    apply_required_settings(dfs[0].sparkSession)
    return reduce(DataFrame.unionByName, dfs)
