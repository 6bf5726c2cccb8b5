"""Connected components over near-duplicate links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.components import connected_components
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with ``component_id``, its smallest reachable node."""
    labels = connected_components(links.select("a", "b"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("n")
    )
    components = materialize(components, "components")
    return lookup(labels, components.drop("n"), "label", counts=components).drop(
        "label"
    )


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` after merging each ``a[i]`` with ``b[i]``. A root is its set's smallest index."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = a[is_disjoint]
        b = b[is_disjoint]
        roots = roots.copy()
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
