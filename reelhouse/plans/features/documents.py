"""The three ways of turning a movie's text into `terms`. Each keeps the movie's other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import text
from reelhouse.functions.stop_words import StopWords

PLOT = ("title", "overview")
PLOT_AND_GENRES = (*PLOT, "genre_names")
UNKNOWN_LANGUAGE = "unknown"


def ascii_terms(
    movies: DataFrame, stop_words: StopWords, fields: Sequence[str] = PLOT_AND_GENRES
) -> DataFrame:
    """Add the cleaned `content`, its `tokens`, and as `terms` those that aren't stop words."""
    return (
        movies.withColumn("content", text.content(*fields))
        .withColumn("tokens", text.words("content"))
        .withColumn("terms", stop_words.removed_from("tokens"))
    )


def spaced_terms(movies: DataFrame, stop_words: StopWords) -> DataFrame:
    """The terms of the hashed recommender, in which a doubled space yields an empty term."""
    tokens = text.spaced_tokens(text.content(*PLOT_AND_GENRES))
    return movies.withColumn("terms", tokens).withColumn(
        "terms", stop_words.removed_from("terms")
    )


def unicode_terms(movies: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add `lang` and `terms` that keep all scripts and drop that language's stop words too."""
    lang = F.coalesce(
        F.nullif(F.lower("original_language"), F.lit("")), F.lit(UNKNOWN_LANGUAGE)
    )
    tokens = text.words(text.content(*PLOT_AND_GENRES, unicode=True), unicode=True)
    return movies.withColumns({"lang": lang, "terms": tokens}).withColumn(
        "terms", stop_words.removed_from("terms", lang="lang")
    )
