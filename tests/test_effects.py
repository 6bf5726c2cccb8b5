import pytest

from halfstar.operators.comparison import fit_as_published
from halfstar.operators.effects import ALL_TERMS, ITEM, MONTH, USER, Term
from halfstar.operators.evaluation import summarize_error
from halfstar.operators.fitting import fit_effects, fit_variants
from halfstar.operators.insights import list_effects
from halfstar.operators.scoring import score_holdout, score_requests
from halfstar.sources.tables import CATALOG_SCHEMA, RATING_SCHEMA
from tests.support import assert_same_rows

JANUARY = 0
FEBRUARY = 31 * 86_400
MARCH = 60 * 86_400


@pytest.fixture(scope="module")
def catalog(table):
    return table(
        [(1, "One (1995)", "A|B"), (2, "Two (1995)", "A"), (3, "Three (2001)", "A|B")],
        CATALOG_SCHEMA,
    )


@pytest.fixture(scope="module")
def train(table):
    rows = [
        (1, 1, 5.0, JANUARY),
        (1, 2, 4.0, JANUARY),
        (2, 1, 4.0, FEBRUARY),
        (2, 3, 2.0, JANUARY),
    ]
    return table(
        [*rows, (3, 2, 2.5, FEBRUARY), (3, 3, 0.5, FEBRUARY), (4, 1, 10.0, MARCH)],
        RATING_SCHEMA,
    )


@pytest.fixture(scope="module")
def holdout(table):
    rows = [
        (1, 3, 3.0, FEBRUARY),
        (2, 2, 3.0, JANUARY),
        (3, 1, 4.0, JANUARY),
        (4, 1, 1.0, JANUARY),
    ]
    return table(rows, RATING_SCHEMA)


@pytest.fixture(scope="module")
def models(train, catalog):
    return fit_variants(
        train, catalog, ALL_TERMS, [dict.fromkeys(ALL_TERMS, lam) for lam in (0, 1)]
    )


def test_effects_match_hand_computed_values(models):
    expected = [
        ("item", "1", 2, 1.5, 1.0),
        ("item", "2", 2, 0.25, 0.166667),
        ("item", "3", 2, -1.75, -1.166667),
        ("user", "1", 2, 0.625, 0.611111),
        ("user", "2", 2, 0.125, 0.055556),
        ("user", "3", 2, -0.75, -0.666667),
        ("genres", "A", 2, 0.0625, 0.074074),
        ("genres", "A|B", 4, -0.03125, -0.044444),
        ("year", "1995", 4, -0.171875, 0.099259),
        ("year", "2001", 2, 0.34375, -0.155556),
        ("month", "1", 3, 0.208333, 0.173519),
        ("month", "2", 3, -0.208333, -0.187593),
    ]
    for index, model in enumerate(models):
        assert (model.mu, model.n_rows) == (3.0, 6)
        assert_same_rows(
            list_effects(model),
            [(*row[:3], row[3 + index]) for row in expected],
            tolerance=1e-6,
        )


def test_published_model_fits_month_effect_without_subtracting_genre_effect(
    train, holdout, catalog
):
    scored_df = score_holdout(
        fit_as_published(train, catalog, train_mean=3.0, lam=1), holdout, catalog
    )
    assert_same_rows(
        summarize_error(scored_df),
        [(3, 0, 0.685947, 0.685947, "25 points")],
        tolerance=1e-6,
    )


def test_unseen_keys_contribute_zero_to_fallback(table, models, catalog):
    requests_df = table(
        [(None, 9, MARCH), (1, 9, None)], "user_id bigint, item_id bigint, ts bigint"
    )
    scored_df = score_requests(models[0], requests_df, catalog).select(
        "n_unseen", "prediction", "fallback"
    )
    assert_same_rows(scored_df, [(5, None, 3.0), (4, None, 3.625)])


@pytest.mark.parametrize(
    ("terms", "lam", "message"),
    [
        ([ITEM], -1, "negative"),
        ([], 1, "at least one"),
        ([Term("genres", "genres")], 1, "catalog"),
        ([ITEM, USER, Term("month", MONTH.key, ignores=("item",))], 1, "ignore"),
    ],
)
def test_rejects_invalid_model_config(train, terms, lam, message):
    with pytest.raises(ValueError, match=message):
        fit_effects(train, None, terms, lam)
