"""Recommend from a pool of the most popular movies, using hashed TF-IDF fitted on that pool."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.stop_words import StopWords
from reelhouse.functions.values import popularity_sort_keys
from reelhouse.operators.hashing import DEFAULT_WIDTH, fit_hashed, hashed_vectors
from reelhouse.operators.ranking import top_rows
from reelhouse.operators.similarity.rule import NeighbourCriteria
from reelhouse.operators.similarity.search import TargetIndex
from reelhouse.operators.tfidf import TermModel
from reelhouse.plans.features.documents import tokenize_on_spaces
from reelhouse.scratch import materialize

DEFAULT_POOL_SIZE = 2500
DEFAULT_K = 3


def select_most_popular(movies: DataFrame, n: int) -> DataFrame:
    """Return the `n` most popular movies; unknown popularity sorts last and lower ids win ties."""
    return top_rows(movies, "id", popularity_sort_keys(), n)


@dataclass(frozen=True)
class CandidatePool:
    """Materialized (id, terms) documents for the movies eligible for recommendation."""

    documents: DataFrame

    @classmethod
    def choose(
        cls, movies: DataFrame, stop_words: StopWords, size: int = DEFAULT_POOL_SIZE
    ) -> CandidatePool:
        documents = tokenize_on_spaces(select_most_popular(movies, size), stop_words)
        return cls(materialize(documents.select("id", "terms"), "pool"))

    def recommend(
        self,
        query_documents: DataFrame | None = None,
        *,
        k: int = DEFAULT_K,
        width: int | None = DEFAULT_WIDTH,
        higher_ids_only: bool = False,
    ) -> DataFrame:
        """Return (id, recommended_movie_id, place, similarity), keeping all ties at rank `k`.

        `query_documents` holds the space-tokenized movies to recommend for and defaults to the
        pool itself. If `width` is None, hashing is skipped and each term is its own feature. With
        `higher_ids_only`, each movie is only matched to candidates with a higher id.
        """
        if width:
            vectorize = partial(hashed_vectors, fit_hashed(self.documents, width))
        else:
            vectorize = TermModel.fit(self.documents).vectors
        target_index = TargetIndex.store(vectorize(self.documents))
        criteria = NeighbourCriteria(
            k, keep_ties=True, single_precision=True, higher_ids_only=higher_ids_only
        )
        if query_documents is None:
            neighbours = target_index.nearest_within(criteria)
        else:
            neighbours = target_index.nearest_to(vectorize(query_documents), criteria)
        return neighbours.select(
            "id",
            F.col("neighbour_id").alias("recommended_movie_id"),
            "place",
            F.col("similarity").cast("float"),
        )
