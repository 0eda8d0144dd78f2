"""Normalization and tokenization of movie text."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.values import let

GENRE_SEPARATOR = ", "
ASCII_WHITESPACE = "\t\n\x0b\x0c\r "
# Characters to strip in each mode. Java matches an explicit class faster than ranges or \w.
_ASCII_STRIP_PATTERN = f"[^{ascii_letters}{digits}_{ASCII_WHITESPACE}]"
_UNICODE_STRIP_PATTERN = r"[^\p{L}\p{M}\p{Nd}_\p{IsWhite_Space}]"


def build_normalized_text(*fields: Column | str, unicode: bool = False) -> Column:
    """Join the non-null fields with spaces, strip punctuation and convert to lowercase.

    Non-ASCII characters are also stripped by default; `unicode` keeps accents and all scripts.
    """
    strip_pattern = _UNICODE_STRIP_PATTERN if unicode else _ASCII_STRIP_PATTERN
    return F.lower(F.regexp_replace(F.concat_ws(" ", *fields), strip_pattern, ""))


def split_words(text: Column | str, unicode: bool = False) -> Column:
    """Split on whitespace and drop empty tokens."""
    return F.array_remove(F.split(text, r"\p{IsWhite_Space}" if unicode else r"\s"), "")


def tokenize_like_spark_ml(text: Column) -> Column:
    """Split on each whitespace character, matching Spark ML's Tokenizer.

    Only trailing empty tokens are dropped. An empty string yields one empty token.
    """

    def tokenize(raw_text: Column) -> Column:
        trimmed = F.rtrim(raw_text, F.lit(ASCII_WHITESPACE))
        is_whitespace_only = (trimmed == "") & (raw_text != "")
        return F.when(is_whitespace_only, F.array()).otherwise(F.split(trimmed, r"\s"))

    return let(text, tokenize)


def count_terms(terms: Column | str) -> Column:
    """Compute term frequencies as array<struct<term, tf>> without a shuffle."""

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_terms,
                lambda x, i: F.when(~x.eqNullSafe(F.get(sorted_terms, i + 1)), i),
            )
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, i: encode_run(sorted_terms, ends, end, i)
            ),
        )

    def encode_run(
        sorted_terms: Column, run_ends: Column, end: Column, index: Column
    ) -> Column:
        previous_end = F.coalesce(F.get(run_ends, index - 1), F.lit(-1))
        return F.struct(
            sorted_terms[end].alias("term"), (end - previous_end).alias("tf")
        )

    return let(F.sort_array(terms), run_length_encode)


def is_blank(text: Column | str, whitespace: str = ASCII_WHITESPACE) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.coalesce(F.ltrim(text, F.lit(whitespace)), F.lit("")) == ""


def parse_genres(genre_names: Column | str = "genre_names") -> Column:
    """Split a delimited string into distinct genres sorted by code point. Never returns null."""
    genres = F.split(F.coalesce(genre_names, F.lit("")), GENRE_SEPARATOR)
    return F.sort_array(F.array_distinct(F.array_remove(genres, "")))
