"""Schema evolution for the movie table: add a column whenever the API sends a new field."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from reelhouse.functions.dates import validate_run_date
from reelhouse.functions.json_values import cast_variant
from reelhouse.operators.joins import join_batch
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.plans.etl.current_state import RECORD_KEY, get_latest_movie_records
from reelhouse.schemas import MOVIES, schema
from reelhouse.scratch import materialize, temporary_tables
from reelhouse.sources.keyed_table import KeyedTable
from reelhouse.sources.lake import Lake
from reelhouse.sources.members import (
    to_column_name,
    common_type,
    infer_movie_field_types,
)
from reelhouse.sources.snapshots import read_field_maps
from reelhouse.sources.warehouse import Warehouse

EVOLVING_TABLE = "fct_movie_records"
_FOLDER = "merged/movie_records"
_BASE_SCHEMA = schema(id=LongType(), extract_date=DateType())


def merge_snapshot(
    spark: SparkSession, *, root: str, namespace: str, run_date: dt.date | str
) -> list[str]:
    """Merge one landed snapshot into the table and return the names of the added columns.

    A new field gets a column as soon as it has any value. Columns are never dropped, and types
    are only widened: from integral to fractional, or to variant on a type conflict. Only a schema
    change rewrites the table; otherwise the snapshot's movies are upserted.
    """
    lake = Lake(spark, root)
    warehouse = Warehouse(spark, namespace)
    table = KeyedTable(lake, _FOLDER, _BASE_SCHEMA, ["id"]).as_stored()
    existing = table.read()
    existing_types = {field.name: field.dataType for field in table.schema}

    records = read_field_maps(lake, MOVIES, [validate_run_date(run_date)])
    merged_types = dict(existing_types)
    columns = []
    for field_name, data_type in infer_movie_field_types(records).items():
        name = to_column_name(field_name)
        merged_types[name] = common_type(
            data_type.simpleString(), existing_types.get(name, data_type).simpleString()
        )
        columns.append(
            cast_variant(records.members[field_name], merged_types[name]).alias(name)
        )
    table = KeyedTable(lake, _FOLDER, schema(**merged_types), ["id"])

    with temporary_tables(spark):
        latest = get_latest_movie_records(
            records.select(*RECORD_KEY, "extract_date", *columns)
        )
        existing_dates = existing.select("id", F.col("extract_date").alias("_stored"))
        joined = join_batch(
            _align_to_schema(latest, table.schema), existing_dates, ["id"], "left"
        )
        upserts = joined.filter("_stored IS NULL OR _stored <= extract_date").drop(
            "_stored"
        )
        if merged_types == existing_types or not table.exists():
            table.upsert(upserts)
        else:
            upserts = materialize(upserts, "fresh-movies")
            unchanged = _align_to_schema(existing, table.schema).join(
                upserts, "id", "left_anti"
            )
            table.replace(safe_union_by_name(upserts, unchanged))
    warehouse.expose(EVOLVING_TABLE, table.statement(list(merged_types)))
    return [name for name in merged_types if name not in existing_types]


def _align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    columns = {
        f: F.col(f.name) if f.name in df.columns else F.lit(None) for f in target_schema
    }
    return df.select(
        *[column.cast(f.dataType).alias(f.name) for f, column in columns.items()]
    )
