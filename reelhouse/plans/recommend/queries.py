"""Recommendation and evaluation queries over a directory of input tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.similarity import cells, dense
from reelhouse.operators.similarity.rule import NeighbourCriteria
from reelhouse.operators.tfidf import TermModel, materialize_term_counts
from reelhouse.plans.etl.current_state import (
    build_current_catalog,
    build_genre_dictionary,
)
from reelhouse.plans.etl.queries import refresh_twice
from reelhouse.plans.etl.weekly import run_weekly
from reelhouse.plans.features.documents import (
    PLOT_FIELDS,
    PLOT_AND_GENRE_FIELDS,
    tokenize_ascii,
    tokenize_on_spaces,
    tokenize_unicode,
)
from reelhouse.plans.features.queries import catalog_terms
from reelhouse.plans.recommend.popular import CandidatePool
from reelhouse.schemas import GENRES, MOVIES, RECOMMENDATIONS_TABLE
from reelhouse.scratch import materialize, new_scratch_path
from reelhouse.session import run_concurrently
from reelhouse.sources.arrivals import get_latest_date
from reelhouse.sources.lake import Lake
from reelhouse.sources.tables import InputTables
from reelhouse.sources.warehouse import ExternalWarehouse, Warehouse

EMBEDDING_DIMENSIONS = 64
SWEPT_WIDTHS = (512, 2048, 8192)
SWEPT_POOL_SIZES = (625, 2500, 10_000)


def embedding_top3(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top 3 nearest neighbours of each embedding, including ties."""
    neighbours_df = dense.find_exact_dense_neighbours(
        _load_embeddings(InputTables(spark, sf_dir)), NeighbourCriteria(keep_ties=True)
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def embedding_top3_approximate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's approximate top 3 neighbours, searching only its nearest cells."""
    neighbours_df = cells.find_approximate_dense_neighbours(
        _load_embeddings(InputTables(spark, sf_dir))
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def _build_candidate_pool(tables: InputTables) -> CandidatePool:
    return CandidatePool.choose(tables.catalog, tables.stop_words)


def _load_embeddings(tables: InputTables) -> DataFrame:
    return dense.normalize_valid_vectors(
        tables.embeddings.toDF("id", "vector"), EMBEDDING_DIMENSIONS
    )
