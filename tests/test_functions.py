"""Edge case tests for column expressions. All test text is synthetic."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from reelhouse.functions import dates, json_values, text
from reelhouse.functions.stop_words import StopWords
from reelhouse.plans.features.documents import tokenize_ascii, tokenize_unicode
from tests.comparing import collect_sorted_rows
from tests.made_up import catalog, make_df


def evaluate_expression(spark, expression, cases: dict) -> dict:
    """Map each key of `cases` to the result of `expression` with that key as column `value`."""
    df = make_df(spark, "value string", [(value,) for value in cases])
    return dict(df.select("value", expression).collect())


def test_extract_snapshot_date_uses_first_date_stamp_in_path(spark):
    cases = {
        "b2/raw9/movies_20240229.json": dt.date(2024, 2, 29),
        "movies_20240101.json/chunk_20250101.json": dt.date(2024, 1, 1),
        "movies_20230229.json/chunk_20250101.json": None,
        "movies_202401011.json": None,
        "movies_00000101.json": None,
        "movies_20240101.csv": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, dates.extract_snapshot_date("value"), cases) == cases
    )


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "",
        "2024-1-5",
        "2024-02-30",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T10:00",
    ]
    cases = {"2024-01-05": dt.date(2024, 1, 5), **dict.fromkeys(invalid_dates)}
    assert evaluate_expression(spark, dates.parse_iso_date("value"), cases) == cases


def test_parse_json_strict_requires_entire_body_to_be_valid(spark):
    cases = {
        ' {"a": 1}\n': True,
        "7": True,
        '{"a": 1} x': False,
        "1,2": False,
        "{'a': 1}": False,
    }
    assert (
        evaluate_expression(
            spark, json_values.parse_json_strict(F.col("value")).isNotNull(), cases
        )
        == cases
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        ("string", {'"7"': "7", '""': "", "7": None, "{}": None, "null": None}),
        ("bigint", {"7": 7, "7.5": None, '"7"': None, "true": None, "1e30": None}),
        ("double", {"7": 7.0, "0.1": 0.1, '"n/a"': None, '"NaN"': None, "[1]": None}),
        ("boolean", {"false": False, "0": None, '"true"': None}),
        ("array<bigint>", {"[2, null, 2]": [2, None, 2], "[]": [], "2": None}),
    ],
)
def test_cast_variant_returns_null_on_type_mismatch(spark, kind, cases):
    expression = json_values.cast_variant(F.parse_json("value"), DataType.fromDDL(kind))
    assert evaluate_expression(spark, expression, cases) == cases


def test_add_numeric_field_handles_any_json_value(spark):
    cases = {
        "{}": {"n": 4},
        '{"é":"}"}': {"é": "}", "n": 4},
        "[1]": {"_value": [1], "n": 4},
    }
    actual = evaluate_expression(
        spark, json_values.add_numeric_field(F.col("value"), "n", F.lit(4)), cases
    )
    assert {value: json.loads(line) for value, line in actual.items()} == cases


def test_whitespace_tokenization_matches_spark_ml_tokenizer(spark):
    texts_df = make_df(
        spark, "value string", [(v,) for v in ["", " ", "a  b", " a\t", "a\x0b\nb  "]]
    )
    tokenized_df = Tokenizer(inputCol="value", outputCol="expected").transform(texts_df)
    for expected, actual in tokenized_df.select(
        "expected", text.tokenize_like_spark_ml(texts_df.value)
    ).collect():
        assert actual == expected


def test_count_terms_and_parse_genres(spark):
    count_cases = {"b a b c b": [("a", 1), ("b", 3), ("c", 1)], "": []}
    assert (
        evaluate_expression(
            spark, text.count_terms(text.split_words("value")), count_cases
        )
        == count_cases
    )
    genre_cases = {"b, A, , b": ["A", "b"], "a,b": ["a,b"], "": [], None: []}
    assert (
        evaluate_expression(spark, text.parse_genres("value"), genre_cases)
        == genre_cases
    )


def test_ascii_and_unicode_cleaning(spark):
    movies_df = catalog(
        spark,
        {
            "id": 1,
            "title": "The Vérité",
            "genre_names": "Sci-Fi",
            "original_language": "FR",
        },
        {"id": 2, "title": "Don't!", "overview": "千と\xa03_x scifi"},
        {"id": 3},
    )
    stop_words = StopWords(StopWords.default().entries | {("fr", "scifi")})
    assert collect_sorted_rows(
        tokenize_ascii(movies_df, stop_words), "id", "content", "terms"
    ) == [
        (1, "the vrit scifi", ["vrit", "scifi"]),
        (2, "dont 3_x scifi", ["dont", "3_x", "scifi"]),
        (3, "", []),
    ]
    assert collect_sorted_rows(
        tokenize_unicode(movies_df, stop_words), "id", "lang", "terms"
    ) == [
        (1, "fr", ["vérité"]),
        (2, "unknown", ["dont", "千と", "3_x", "scifi"]),
        (3, "unknown", []),
    ]
