"""K-core filtering: find the largest subgraph in which every user and movie has a minimum degree."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.components import connected_components
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import (
    RotatingScratch,
    materialize,
    materialize_and_measure,
)

log = logging.getLogger(__name__)

MIN_MOVIES = MIN_USERS = 5
# If pruning hasn't converged after this many passes, removals are probably cascading along a chain.
CHAIN_PRUNING_INTERVAL = 10


def flag_core_ratings(
    ratings: DataFrame, min_movies: int = MIN_MOVIES, min_users: int = MIN_USERS
) -> DataFrame:
    """Return the valid ratings, including duplicates, with ``in_core`` true if both user and movie are in the core.

    Within the core, every user has at least ``min_movies`` distinct movies and every movie ``min_users`` users.
    """
    flagged = ratings.filter(is_in_rating_range())
    pairs = find_core_pairs(flagged, {"user_id": min_movies, "item_id": min_users})
    for side in ("user", "item"):
        core_ids = materialize(
            pairs.selectExpr(f"{side}_id", f"true AS has_{side}").distinct(),
            f"core-{side}s",
        )
        flagged = lookup(flagged, core_ids, f"{side}_id", keys_from=ratings)
    return flagged.select(
        *ratings.columns, F.expr("(has_user AND has_item) IS TRUE AS in_core")
    )


def find_core_pairs(ratings: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the core's distinct pairs by alternately pruning low-degree users and movies until convergence."""
    pairs, metrics = materialize_and_measure(
        ratings.select(*min_degrees).distinct(), "pairs", n=F.count("*")
    )
    scratch = RotatingScratch(ratings.sparkSession)
    for n_passes in count(1):
        n_before = metrics["n"]
        with scratch.step():
            if n_passes % CHAIN_PRUNING_INTERVAL == 0:
                pairs = _prune_cascading_chains(pairs, min_degrees)
            remaining = pairs
            for key, min_degree in min_degrees.items():
                low_degree_ids = (
                    remaining.groupBy(key)
                    .count()
                    .filter(F.col("count") < min_degree)
                    .select(key)
                )
                remaining = lookup(
                    remaining,
                    materialize(low_degree_ids, "sparse"),
                    key,
                    "anti",
                    keys_from=pairs,
                )
            pairs, metrics = materialize_and_measure(remaining, "pairs", n=F.count("*"))
        log.info("%d pairs are left after %d passes", metrics["n"], n_passes)
        if metrics["n"] in (0, n_before):
            return pairs


def _prune_cascading_chains(pairs: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Remove in one step the chains that iterative pruning would remove at one link per pass.

    A user or movie at or below its minimum degree loses all its pairs if it loses one. Pairs connected through such
    users and movies are therefore removed together as soon as one of them is below its minimum.
    """
    indexed_pairs = materialize(
        pairs.withColumn("node", F.monotonically_increasing_id()), "numbered-pairs"
    )

    def build_edges(key: str, min_degree: int) -> DataFrame:
        degrees = indexed_pairs.groupBy(key).agg(
            F.min("node").alias("b"), F.count("*").alias("n")
        )
        at_or_below_min = materialize(degrees.filter(F.col("n") <= min_degree), "tight")
        return lookup(indexed_pairs, at_or_below_min, key, "inner").selectExpr(
            "node AS a", "b", f"n < {min_degree} AS falls"
        )

    edges = materialize(
        DataFrame.union(*(build_edges(*side) for side in min_degrees.items())), "ties"
    )
    labels = connected_components(edges.select("a", "b"))
    labels_to_drop = (
        labels.join(edges.filter("falls").selectExpr("a AS node"), "node", "semi")
        .select("label")
        .distinct()
    )
    nodes_to_drop = lookup(
        labels, materialize(labels_to_drop, "falling"), "label", "semi"
    )
    return materialize(
        indexed_pairs.join(nodes_to_drop, "node", "anti").drop("node"), "pairs"
    )
