"""Connected components of the bipartite user-movie rating graph."""

from __future__ import annotations

import logging
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize, materialize_and_measure

log = logging.getLogger(__name__)


def summarize_rating_components(ratings: DataFrame) -> DataFrame:
    """Return ``component_id`` (the lowest movie id), ``n_users``, ``n_movies`` and ``n_ratings`` per component.

    User nodes are eliminated up front by linking each user's lowest movie id to their others, with one edge per rating.
    """
    ratings = ratings.filter(is_in_rating_range())
    users = ratings.groupBy("user_id").agg(
        F.min("item_id").alias("node"), F.count("*").alias("n")
    )
    users = materialize(users, "users")
    edges = lookup(ratings, users.drop("n"), "user_id").selectExpr(
        "item_id AS a", "node AS b"
    )
    node_counts = users.groupBy("node").agg(
        F.count("*").alias("n_users"), F.sum("n").alias("n_ratings")
    )
    return (
        connected_components(edges)
        .join(node_counts, "node", "left")
        .groupBy("label")
        .agg(
            F.min("node").alias("component_id"),
            F.sum("n_users").alias("n_users"),
            F.count("*").alias("n_movies"),
            F.sum("n_ratings").alias("n_ratings"),
        )
        .drop("label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with a ``label`` that identifies its component.

    Each iteration contracts every node into the minimum of itself and its neighbours, until no edges remain. Ordering
    by id collapses hubs in one or two iterations but converges slowly on sorted chains. Once an iteration fails to
    halve the edge count, the order is therefore randomized, which takes O(log n) iterations on any graph.
    """
    edges, n_edges = _materialize_edges(edges)
    labels = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .selectExpr("node", "node AS label")
    )
    order_by_id = True
    for iteration in count():
        log.info("%d edges are left after %d passes", n_edges, iteration)
        if not n_edges:
            return labels
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (label, candidate)"
        )
        sort_key = "candidate" if order_by_id else f"xxhash64(candidate, {iteration})"
        merges = materialize(
            candidates.groupBy("label").agg(
                F.expr(f"min_by(candidate, {sort_key}) AS merged")
            ),
            "merges",
        )

        remaining_edges = _relabel(
            _relabel(edges, "a", merges, edges), "b", merges, edges
        ).filter("a != b")
        relabelled = _relabel(labels, "label", merges, labels)
        (edges, n_remaining), labels = run_concurrently(
            edges.sparkSession,
            [
                partial(_materialize_edges, remaining_edges),
                partial(materialize, relabelled, "labels"),
            ],
        )
        order_by_id = order_by_id and 2 * n_remaining <= n_edges
        n_edges = n_remaining


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate and materialize the edges, returning them with their count excluding self-loops."""
    distinct_edges = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    distinct_edges, metrics = materialize_and_measure(
        distinct_edges, "edges", n=F.expr("count_if(a != b)")
    )
    return distinct_edges, metrics["n"]


def _relabel(
    df: DataFrame, column: str, merges: DataFrame, keys_from: DataFrame
) -> DataFrame:
    joined = lookup(
        df, merges.withColumnRenamed("label", column), column, keys_from=keys_from
    )
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")
