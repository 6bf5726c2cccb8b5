"""Tests that run jobs on tiny tables and compare the output with hand-computed results."""

from math import log2, sqrt

import pytest
from halfstar.plans import (
    evaluation,
    exploration,
    maintenance,
    models,
    quality,
    selection,
)
from halfstar.sources.store import Store
from halfstar.sources.tables import SCHEMAS
from tests.odd_tables import epoch_to_datetime
from tests.support import assert_same_rows

MARCH_2015 = 1_426_000_000
MARCH_2016 = 1_458_000_000
MOVIES = [(1, "One (2000)", "A|B"), (2, "Two (2010)", "A")]
RATINGS = [(1, 1, 5.0, MARCH_2015), (2, 1, 3.0, MARCH_2015), (1, 2, 1.0, MARCH_2016)]
HOLDOUT = [(2, 2, 2.0, MARCH_2016)]
# The mean is 3. With lam=1, the effects are -1 for movie 2 and -1/3 for user 2, leaving residual sums of 8/9 for movie 1
# and -10/9 for movie 2. Genres and year each scale those by 1/3 and 1/2, and the month effect is 1/4 of the remainder.
MONTH_EFFECT = (8 / 81 - 5 / 18) / 4


@pytest.fixture
def run(spark, table, tmp_path):
    """Return a function that runs a job on the default tables. Keyword arguments override or add tables."""

    def run_job(job, options=None, **table_overrides):
        for name, rows in {
            "movies": MOVIES,
            "ratings": RATINGS,
            "tuning_ratings": HOLDOUT,
            **table_overrides,
        }.items():
            table(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        return job(spark, str(tmp_path), **options or {})

    return run_job


def test_effect_ablation(run):
    predictions = {
        "none": 3 - 1 - 1 / 3 - 5 / 9 - 5 / 18 + MONTH_EFFECT,
        "item": 3 - 1 - 1 / 2 + (2 / 9 - 1 / 2) / 4,
        "user": 3 - 1 - 1 / 2 - 1 / 4 + (2 / 27 - 1 / 4) / 4,
        **dict.fromkeys(
            ("genres", "year"), 3 - 1 - 1 / 3 - 5 / 9 + (8 / 27 - 5 / 9) / 4
        ),
        "month": 3 - 1 - 1 / 3 - 5 / 9 - 5 / 18,
    }
    expected = [
        (ablated_term, 1, 2 - prediction)
        for ablated_term, prediction in predictions.items()
    ]
    assert_same_rows(run(selection.effect_ablation, {"lam": 1}), expected)


def test_effect_order_comparison(run):
    errors = {
        **dict.fromkeys(("item,user,genres", "genres,user,item"), 8 / 9),
        **dict.fromkeys(("item,genres,user", "genres,item,user"), 17 / 18),
        **dict.fromkeys(("user,item,genres", "user,genres,item"), 1 / 2),
    }
    assert_same_rows(
        run(selection.effect_order_comparison, {"lam": 1}),
        [(order, 1, x) for order, x in errors.items()],
    )


def test_movie_age_effects(run):
    expected = [
        (15, 2, (8 / 81 - 2 * MONTH_EFFECT) / 3),
        (6, 1, (-5 / 18 - MONTH_EFFECT) / 2),
    ]
    assert_same_rows(run(models.movie_age_effects, {"lam": 1}), expected)


def test_temporal_backtest(run):
    # The first year has a mean of 4, no movie effect, and an effect of 1/2 for user 1.
    assert_same_rows(
        run(selection.temporal_backtest, {"lam": 1}), [(2016, 2, 1, 1, 3.0, 3.5)]
    )


def test_effect_significance(run):
    # With lam=0, successive models predict 3, 1, 0 and -0.5 for the rating of 2, and 3, 4, 4.5 and 4.75 for the 4.
    gains = {
        "item": (0, 1),
        "user": (-3, -0.25),
        "genres": (-2.25, -0.3125),
        "year": (0, 0),
        "month": (0, 0),
    }
    expected = [
        (term, 2, 2, (a + b) / 2, (b - a) / 2, (a + b) / (b - a) if b else None)
        for term, (a, b) in gains.items()
    ]
    holdout_rows = [*HOLDOUT, (1, 1, 4.0, MARCH_2016)]
    assert_same_rows(
        run(selection.effect_significance, {"lam": 0}, tuning_ratings=holdout_rows),
        expected,
    )


def test_holdout_leakage(run):
    holdout_rows = [(1, 1, 5.0, MARCH_2016), (2, 1, 1.0, MARCH_2016), *HOLDOUT]
    expected = [
        ("same_rating", 1, 5 - 4.75),
        ("same_pair", 1, 3.25 - 1),
        ("none", 1, 2 - 0.5),
    ]
    assert_same_rows(
        run(evaluation.holdout_leakage, {"lam": 0}, validation_ratings=holdout_rows),
        expected,
    )


def test_rating_noise_floor(run):
    ratings = [
        (1, 1, 2.0, 1),
        (1, 1, 4.0, 2),
        (1, 1, 4.0, 2),
        (2, 1, 3.0, 1),
        (2, 1, 3.0, 2),
        (3, 1, 5.0, 1),
    ]
    assert_same_rows(run(evaluation.rating_noise_floor, ratings=ratings), [(2, 1, 1.0)])


def test_genre_year_totals(run):
    movie1_stats = (2, 2, 1, 4.0)
    movie2_stats = (1, 1, 1, 1.0)
    combined_stats = (3, 2, 2, 3.0)
    expected = [
        *(("genre_year", genre, 2000, *movie1_stats) for genre in "AB"),
        ("genre_year", "A", 2010, *movie2_stats),
        ("genre", "A", None, *combined_stats),
        ("genre", "B", None, *movie1_stats),
        ("year", None, 2000, *movie1_stats),
        ("year", None, 2010, *movie2_stats),
        ("all", None, None, *combined_stats),
    ]
    assert_same_rows(run(exploration.genre_year_totals), expected)


def test_duplicate_movies(run):
    pairs = [
        ("a b", "A\tb "),
        ("ΟΔΟΣ", "οδος"),
        ("STRASSE", "Straße"),
        ("Café", "café"),
        ("ab", "cafe"),
    ]
    movies = [
        (item, title, None)
        for item, title in enumerate(title for pair in pairs for title in pair)
    ]
    expected = [
        (item, title, {1: 2, 2: 1}.get(item, 0), max(item - item % 2, 1))
        for item, title, _ in movies[:8]
    ]
    assert_same_rows(
        run(
            quality.duplicate_movies,
            movies=[*movies, (20, None, None), (21, " ", None)],
        ),
        expected,
    )


def test_catalog_as_of(spark, run, tmp_path):
    changes = [
        (10, 1, "Lost", "X", False, epoch_to_datetime(100)),
        *[(11, 1, "Renamed", None, False, epoch_to_datetime(100))] * 2,
        (5, 1, "Ignored", "X", True, epoch_to_datetime(1000)),
        (6, 1, "Back", "C", False, epoch_to_datetime(1001)),
        (7, 3, "New", "D", False, epoch_to_datetime(-5)),
    ]
    expected = {
        (1, 99): (None, True, "One (2000)", "A|B"),
        (1, 100): (11, True, "Renamed", None),
        (1, 999): (11, True, "Renamed", None),
        (1, 1000): (5, False, None, None),
        (1, 10**6): (6, True, "Back", "C"),
        (3, -6): (None, False, None, None),
        (3, 0): (7, True, "New", "D"),
    }
    feed = [
        (event_id, 1, item, None, ts, epoch_to_datetime(ts))
        for event_id, (item, ts) in enumerate(expected)
    ]
    options = {"output_dir": str(tmp_path / "out")}
    result_df = run(
        maintenance.catalog_as_of, options, movie_changes=changes, rating_feed=feed * 2
    )
    assert_same_rows(
        result_df,
        [(*event[:5], *entry) for event, entry in zip(feed, expected.values())],
    )

    history_df = (
        Store(spark, options["output_dir"])
        .read("catalog_history")
        .filter("item_id = 1")
    )
    validity_periods_df = history_df.selectExpr(
        "change_id", "unix_seconds(valid_from)", "unix_seconds(valid_to)"
    )
    assert_same_rows(
        validity_periods_df,
        [(None, None, 100), (11, 100, 1000), (5, 1000, 1001), (6, 1001, None)],
    )
