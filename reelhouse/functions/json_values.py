"""JSON parsing without type coercion. A mistyped value becomes null without affecting others."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

from reelhouse.functions.values import let

WRAPPED_VALUE_KEY = "_value"
# JSON type names by the first letter of Spark's variant schema; all other schemas are numbers.
_JSON_TYPES = {"V": "null", "S": "string", "A": "array", "O": "object"}


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one valid JSON value.

    Spark's parser stops after the first value. To detect trailing content, parse `[text, sentinel]`
    and check that the sentinel is the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return let(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def members(value: Column) -> Column:
    """Return a JSON object's fields as a case-sensitive map, or null for non-objects."""
    return value.try_cast("map<string, variant>")


def get_json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    schema = F.schema_of_variant(value)
    type_expr = F.when(schema == "BOOLEAN", "boolean")
    for prefix, type_name in _JSON_TYPES.items():
        type_expr = type_expr.when(schema.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant strictly. Numeric types accept whole numbers but not numeric strings."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast("array<variant>"),
            lambda x: cast_variant(x, data_type.elementType),
        )
    converted = value.try_cast(data_type)
    if isinstance(data_type, (StringType, BooleanType)):
        return F.when(
            F.schema_of_variant(value) == data_type.simpleString().upper(), converted
        )
    if isinstance(data_type, NumericType):
        is_compatible = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
        if isinstance(data_type, IntegralType):
            is_compatible &= converted == value.try_cast("double")
        return F.when(is_compatible, converted)
    return converted


def add_numeric_field(json_text: Column, name: str, number: Column) -> Column:
    """Append a numeric field to compact JSON. Non-object values are wrapped under `_value`."""
    prefix = (
        F.when(json_text == "{}", "{")
        .when(
            json_text.startswith("{"),
            F.overlay(json_text, F.lit(","), F.length(json_text)),
        )
        .otherwise(F.concat(F.lit(f'{{"{WRAPPED_VALUE_KEY}":'), json_text, F.lit(",")))
    )
    return F.concat(prefix, F.lit(f'"{name}":'), number.cast("string"), F.lit("}"))
