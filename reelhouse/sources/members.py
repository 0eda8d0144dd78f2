"""Schema evolution: convert undeclared JSON fields to columns without data loss."""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, VariantType

from reelhouse.functions.json_values import cast_variant
from reelhouse.schemas import MOVIE_CATALOG_SCHEMA, MOVIES, UNPUBLISHED_FIELDS
from reelhouse.settings import MAX_FIELDS
from reelhouse.sources.snapshots import METADATA_FIELDS

_RESERVED_COLUMNS = {"source_file", "entry_no", *MOVIE_CATALOG_SCHEMA.names} - set(
    MOVIES.record.names
)


def infer_movie_field_types(records_df: DataFrame) -> dict[str, DataType]:
    """Return the types of the published fields and all undeclared fields in the `members` column.

    An undeclared field gets the common type of its values, widening integers to doubles if needed.
    Conflicting types fall back to variant, which `cast_column_or_null` casts on read.
    """
    values_df = records_df.select(F.explode("members").alias("member", "value"))
    values_df = values_df.filter(
        ~F.col("member").isin(*MOVIES.record.names, *METADATA_FIELDS)
    )
    sql_type = F.lower(F.schema_of_variant("value"))
    sql_type = F.regexp_replace(sql_type, r"decimal\((1?[0-8]|9),0\)", "bigint")
    sql_type = F.regexp_replace(sql_type, r"decimal\(\d+,\d+\)", "double")
    sql_type = F.regexp_replace(
        sql_type, r"(?s)\A(object|array<(object|array|variant)).*", "variant"
    )
    types_df = (
        values_df.select("member", sql_type.alias("shape"))
        .filter("shape != 'void'")
        .distinct()
    )

    max_fields = MAX_FIELDS.of(records_df.sparkSession)
    undeclared_fields = (
        types_df.groupBy("member").agg(F.collect_list("shape")).take(max_fields + 1)
    )
    if len(undeclared_fields) > max_fields:
        raise ValueError(
            f"the records have more than {max_fields} members; raise {MAX_FIELDS.key}"
        )
    declared_types = {
        f.name: f.dataType for f in MOVIES.record if f.name not in UNPUBLISHED_FIELDS
    }
    return declared_types | {
        field_name: common_type(*sql_types)
        for field_name, sql_types in sorted(undeclared_fields)
    }


def common_type(*sql_types: str) -> DataType:
    """Return the narrowest type that can hold values of all the given SQL types."""
    candidate_types = set(sql_types)
    if all(sql_type.startswith("array") for sql_type in candidate_types):
        candidate_types = candidate_types - {"array<void>"} or {"array<string>"}
    if len({sql_type.replace("bigint", "double") for sql_type in candidate_types}) > 1:
        return VariantType()
    return DataType.fromDDL(max(candidate_types))


def to_column_name(field_name: str) -> str:
    """Return the field name if safe and unreserved; otherwise sanitize it and append a hash."""
    if (
        re.fullmatch("[a-z][a-z0-9_]*", field_name)
        and field_name not in _RESERVED_COLUMNS
    ):
        return field_name
    return f"{re.sub('[^a-z0-9]', '_', field_name.lower())}_{zlib.crc32(field_name.encode()):08x}"


def cast_column_or_null(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Cast a column to `data_type`, returning null if the column is missing or the cast fails."""
    if name not in df.columns:
        return F.lit(None).cast(data_type).alias(name)
    if df.schema[name].dataType == data_type:
        return F.col(name)
    return cast_variant(F.col(name).cast("variant"), data_type).alias(name)
