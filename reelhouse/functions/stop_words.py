"""Stop-word lists, compiled into the query plan as a hash set."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.settings import MAX_STOP_WORDS

ENGLISH = "en"


@dataclass(frozen=True)
class StopWords:
    """A set of (language, word) pairs. Words are matched exactly as stored."""

    entries: frozenset[tuple[str, str]]

    @classmethod
    def from_table(cls, df: DataFrame) -> StopWords:
        max_words = MAX_STOP_WORDS.of(df.sparkSession)
        rows = df.select("lang", "word").take(max_words + 1)
        if len(rows) > max_words:
            raise ValueError(
                f"there are more than {max_words} stop words; raise {MAX_STOP_WORDS.key}"
            )
        return cls(frozenset((row.lang, row.word) for row in rows))

    @classmethod
    def default(cls) -> StopWords:
        """Load Spark's default English stop words."""
        english_words = StopWordsRemover.loadDefaultStopWords("english")
        return cls(frozenset((ENGLISH, word) for word in english_words))

    def removed_from(self, tokens_col: str, lang: str | None = None) -> Column:
        """Remove stop words from `tokens_col`, for English and the language in column `lang`."""
        predicate = _build_not_in_predicate(
            "token", (word for word_lang, word in self.entries if word_lang == ENGLISH)
        )
        if lang:
            tagged_words = (
                f"{word} {word_lang}"
                for word_lang, word in self.entries
                if " " not in word
            )
            predicate += " AND " + _build_not_in_predicate(
                f"concat(token, ' ', `{lang}`)", tagged_words
            )
        return F.expr(f"filter(`{tokens_col}`, token -> {predicate})")


def _build_not_in_predicate(expression: str, values: Iterable[str]) -> str:
    escaped = sorted(
        value.replace("\\", "\\\\").replace("'", "\\'") for value in values
    )
    literals = ", ".join(f"'{value}'" for value in escaped)
    return f"{expression} NOT IN ({literals})" if literals else "true"
