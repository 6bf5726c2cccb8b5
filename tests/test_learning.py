"""Validate iterative models by their optimality conditions or holdout accuracy."""

import logging
import random
import re
from collections import Counter, defaultdict
from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.operators.clusters import cluster_users
from halfstar.operators.layout import laid_out
from halfstar.operators.traits import estimate_movie_ratings
from halfstar.plans import models, shared_sql
from halfstar.sources.tables import CATALOG_SCHEMA, RATING_SCHEMA
from tests import brute_force
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    fetch,
    get_physical_plan,
    collect_rows,
    settings,
)


@pytest.fixture(scope="module")
def two_camps(table):
    """Return synthetic ratings from two user segments, plus some duplicate and invalid rows.

    Users mostly rate their own segment's movies and always rate those highly.
    """
    rng = random.Random(0)
    rows = [
        (user << 40, item, 5.0 if user % 2 == item % 2 else 1.0, None)
        for user in range(-100, 100)
        for item in range(60)
        if rng.random() < (0.4 if user % 2 == item % 2 else 0.08)
    ]
    return table([*rows, *rows[:50], (1, 0, nan, 0), (0, 99, None, 0)], RATING_SCHEMA)


def test_converged_effects_satisfy_optimality_conditions(spark, odd_dir):
    fitted = {
        (term, key): (n, effect)
        for term, key, n, effect in collect_rows(
            models.converged_effects(spark, odd_dir)
        )
    }
    ratings = fetch(
        odd_dir,
        f"SELECT user_id, item_id, rating - avg(rating) OVER () FROM {shared_sql.TRAIN}",
    )
    residuals = defaultdict(list)
    for user, item, deviation in ratings:
        residuals["user", user].append(deviation - fitted["item", item][1])
        residuals["item", item].append(deviation - fitted["user", user][1])
    assert fitted == {
        key: (len(values), pytest.approx(sum(values) / (len(values) + 4.75), abs=5e-4))
        for key, values in residuals.items()
    }


def test_clustering_keeps_over_a_thousand_genres_as_separate_features(table):
    rng = np.random.default_rng(0)
    counts = (rng.random((400, 1200)) < 0.02).astype(int)
    counts[np.arange(400), 1100 + np.arange(400) % 8] = 30
    counts[8] = 2 * counts[0]
    rows = [
        (user, f"g{genre:04d}", counts[user, genre])
        for user, genre in np.argwhere(counts)
    ]
    users = sorted(
        cluster_users(table(rows, "user_id bigint, genre string, n bigint")).collect()
    )
    assert [user.top_genre for user in users] == [
        f"g{1100 + user % 8}" for user in range(400)
    ]

    clusters = np.array([user.cluster for user in users])
    profiles = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    assert (
        np.mean(
            ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == clusters
        )
        >= 0.97
    )
    assert clusters[0] == clusters[8] and len(set(clusters)) == 8


def test_prepartitioned_ratings_are_not_shuffled_for_user_or_item_joins(spark, table):
    rows = brute_force.generate_random_ratings(6000, n_users=300, n_items=50)
    with settings(spark, NO_BROADCAST_CONF), laid_out(
        table(rows, RATING_SCHEMA).repartition(4, "ts")
    ) as layout:
        assert layout.rows.where("user_id = 0").select("block").distinct().count() > 1
        for (group_key, group_index), (join_key, join_index) in (
            (("user_id", 0), ("item_id", 1)),
            (("item_id", 1), ("user_id", 0)),
        ):
            joined_df = layout.with_table(
                spark.range(300).selectExpr(f"id AS {join_key}", "id AS x"), join_key
            )
            totals_df = layout.totals(joined_df, group_key, F.sum("x"))
            ratings_shuffle_pattern = (
                r"Exchange.*\n(.*(Project|Filter) .*\n)*.*InMemoryTableScan \[user"
            )
            assert not re.search(ratings_shuffle_pattern, get_physical_plan(totals_df))
            expected = Counter()
            for row in rows:
                expected[row[group_index]] += row[join_index]
            assert_same_rows(totals_df, expected.items())


@pytest.mark.parametrize("max_collected_traits", [100, 0])
def test_movie_estimates_match_full_ridge_regression(table, max_collected_traits):
    movies = {
        0: ("Zero (1999)", "A||B|A", {"A", "B", 199}),
        1: ("One (1990)", "all", {"all", 199}),
        2: ("Two (  -5)", "A", {"A", -1}),
        3: (None, None, set()),
        8: ("Unrated (1991)", "B|New", {"B", "New", 199}),
    }
    ratings = brute_force.generate_random_ratings(60, n_users=9, n_items=5)
    columns = [None, "A", "B", "New", "all", 199, -1, *((item,) for item in range(9))]

    def encode_features(item, include_id):
        features = {
            None,
            *(movies[item][2] if item in movies else ()),
            (item,) if include_id else None,
        }
        return np.array([column in features for column in columns], dtype=float)

    x = np.array([encode_features(row[1], True) for row in ratings])
    y = np.array([row[2] for row in ratings])
    weights = np.linalg.solve(
        x.T @ x + 4.75 * np.eye(len(columns)), x.T @ (y - y.mean())
    )
    counts = Counter(row[1] for row in ratings)
    expected = [
        (
            i,
            counts[i],
            *(
                y.mean() + encode_features(i, include_id) @ weights
                for include_id in (0, 1)
            ),
        )
        for i in {*movies, *counts}
    ]
    catalog_df = table(
        [(item, title, genres) for item, (title, genres, _) in movies.items()],
        CATALOG_SCHEMA,
    )
    ratings = table([*ratings, (1, 7, None, 1)], RATING_SCHEMA)
    assert_same_rows(
        estimate_movie_ratings(
            ratings, catalog_df, max_collected_traits=max_collected_traits
        ),
        expected,
    )
    assert_same_rows(
        estimate_movie_ratings(ratings.limit(0), catalog_df),
        [(item, 0, None, None) for item in movies],
    )


def test_clustering_handles_fewer_users_than_clusters(table):
    counts = [
        (user, genre, 1 + user * n)
        for user in range(3)
        for n, genre in enumerate("abc")
    ]
    clustered_df = cluster_users(
        table(counts, "user_id bigint, genre string, n bigint")
    )
    assert sorted(row.cluster for row in clustered_df.collect()) == [0, 1, 2]
