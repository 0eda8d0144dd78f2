"""Approximate top-k search over sparse vectors, with measured recall.

Two vectors are compared only if some term is among the highest-weighted of both, which frequent
terms rarely are. Candidate pairs are scored by exact cosine similarity. The number of top terms is
calibrated against the exact neighbours of a sample of probes. Hot terms are split into tiles without
dropping any pair, so the same pairs are compared at any scale.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import broadcast_if_small, split_into_tiles
from reelhouse.operators.similarity.copies import search_with_deduplication
from reelhouse.operators.similarity.rule import (
    NeighbourCriteria,
    best_overall,
    sample_probes,
)
from reelhouse.operators.similarity.search import TargetIndex
from reelhouse.operators.similarity.term_join import match_groups
from reelhouse.scratch import materialize
from reelhouse.settings import TILE_ENTRIES

log = logging.getLogger(__name__)

# Added to the requested recall to allow for sampling error.
_RECALL_MARGIN = 0.02


def find_approximate_neighbours(vectors: DataFrame, k: int, recall: float) -> DataFrame:
    """Find up to `k` neighbours per vector, achieving at least `recall` on a sample of probes."""
    terms_by_weight = F.sort_array(F.arrays_zip("weights", "terms"), asc=False)["terms"]
    ranked_df = vectors.select(
        "id", "terms", "weights", terms_by_weight.alias("ranking")
    )
    search = partial(_search, rule=NeighbourCriteria(k), recall=recall)
    return search_with_deduplication(
        materialize(ranked_df, "vectors"), NeighbourCriteria(k), search
    )


def _search(vectors: DataFrame, rule: NeighbourCriteria, recall: float) -> DataFrame:
    index = TargetIndex(vectors.drop("ranking"), listed=None)
    ground_truth = materialize(
        index.nearest_to(sample_probes(index.stored), rule), "sample-neighbours"
    )
    depth = _estimate_search_depth(vectors, ground_truth, recall)
    log.info("comparing vectors that share one of their %d strongest terms", depth)
    capacity = TILE_ENTRIES.of(vectors.sparkSession)
    tiled_df = split_into_tiles(
        _explode_top_terms(vectors, depth), ["term"], F.size("terms"), capacity
    )
    return best_overall(match_groups(tiled_df, ["term", "part"], rule), rule)


def _estimate_search_depth(
    vectors: DataFrame, ground_truth: DataFrame, recall: float
) -> int:
    """Estimate how many top terms per vector are needed to reach `recall` on `ground_truth`."""
    pairs = ground_truth
    for id_col in ("id", "neighbour_id"):
        rankings = vectors.select("id", "ranking").toDF(id_col, f"{id_col}_ranking")
        pairs = pairs.join(
            rankings.join(broadcast_if_small(ground_truth), id_col, "left_semi"), id_col
        )

    def get_depth(term: Column) -> Column:
        return F.greatest(
            *[F.array_position(ranking, term) for ranking in ranking_cols]
        )

    ranking_cols = ["id_ranking", "neighbour_id_ranking"]
    depths = pairs.select(
        F.array_min(F.transform(F.array_intersect(*ranking_cols), get_depth))
    ).toArrow()[0]
    target_recall = min(recall + _RECALL_MARGIN, 1)
    return (
        int(np.quantile(depths, target_recall, method="higher")) if len(depths) else 1
    )


def _explode_top_terms(vectors: DataFrame, depth: int) -> DataFrame:
    """Replicate each vector once for each of its `depth` highest-weighted terms."""
    top_term = F.explode(F.slice("ranking", 1, depth)).alias("term")
    roles = {"floor": F.lit(0.0), "is_probe": F.lit(True), "is_target": F.lit(True)}
    return vectors.select("id", "terms", "weights", top_term).withColumns(roles)
