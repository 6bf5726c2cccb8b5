"""DuckDB SQL equivalents of the model selection jobs."""

from itertools import pairwise, permutations

from halfstar.operators.comparison import METHODS
from halfstar.plans.shared_sql import (
    ALL_KEYS,
    IS_VALID_TIMESTAMP,
    ID_KEYS,
    LAM_GRID,
    RATED_AT,
    SCORE,
    TERM_NAMES,
    TRAIN,
    TUNING,
    clamp,
    add_features_sql,
    fit,
    was_fitted_sql,
    is_best,
    rmse,
    score_rows_sql,
    strict_rmse,
    union,
)

SWEEP = f"""{fit('sweep', lams=LAM_GRID)},
swept AS MATERIALIZED (FROM {score_rows_sql('sweep', TUNING, ALL_KEYS)} WHERE {was_fitted_sql(ID_KEYS)}),
losses AS (
    SELECT lam, count(rating) AS n, {strict_rmse('prediction')} AS rmse, {strict_rmse(clamp('prediction'))} AS clamped
    FROM sweep_settings LEFT JOIN swept USING (lam) GROUP BY lam),
tuned AS (FROM losses ORDER BY rmse NULLS LAST, lam LIMIT 1)"""

LAMBDA_CURVE = (
    f"WITH {SWEEP} SELECT lam, n, rmse, {is_best('lam')} AS is_best FROM losses"
)

BEST_LAMBDA = f"WITH {SWEEP} SELECT lam, rmse FROM tuned WHERE rmse IS NOT NULL"

_PARTIAL_SUMS = [
    " + ".join(["mu", *(f"{key}_effect" for key in ALL_KEYS[:n_terms])])
    for n_terms in range(6)
]
_STEPS = [
    *(
        f"SELECT 0::DOUBLE AS lam, {strict_rmse(expr)} AS rmse FROM swept s WHERE s.lam = 0"
        for expr in _PARTIAL_SUMS
    ),
    "SELECT lam, rmse FROM tuned",
    "SELECT lam, clamped FROM tuned",
]
_NAMED_STEPS = [
    f"SELECT {step} AS step, '{method}' AS method, * FROM ({query})"
    for step, (method, query) in enumerate(zip(METHODS, _STEPS), start=1)
]

MODEL_COMPARISON = (
    f"WITH {SWEEP} SELECT *, {SCORE} AS score FROM ({union(_NAMED_STEPS)})"
)

PER_EFFECT_LAMBDA_GRID = f"""
WITH {fit('m', ['item_id'], lams='FROM range(11)')},
cells AS (SELECT lam, range::DOUBLE AS lam_user FROM m_settings, range(11)),
users AS (
    SELECT lam, user_id, count(*) AS n, sum(rating - prediction) AS total
    FROM {score_rows_sql('m', TRAIN, ['item_id'])} GROUP BY lam, user_id),
tested AS (FROM {score_rows_sql('m', TUNING, ['item_id'])} JOIN users USING (lam, user_id)),
losses AS (
    SELECT lam AS lam_item, lam_user, {rmse('prediction + total / (n + lam_user)')} AS rmse
    FROM cells LEFT JOIN tested USING (lam) GROUP BY lam, lam_user)
SELECT *, {is_best('lam_item, lam_user')} AS is_best FROM losses
"""

# Fit a movie and user model per (refit, lam) on the training CTE "past" and apply it to the test CTE "ahead".
_REFITS = """
means AS (SELECT refit, lam, avg(rating) AS mu, count(*) AS n_fit FROM past GROUP BY ALL),
items AS (
    SELECT refit, lam, item_id, sum(rating - mu) / (count(*) + lam) AS item_effect
    FROM past JOIN means USING (refit, lam) GROUP BY refit, lam, item_id),
users AS (
    SELECT refit, lam, user_id, sum(rating - mu - item_effect) / (count(*) + lam) AS user_effect
    FROM past JOIN means USING (refit, lam) JOIN items USING (refit, lam, item_id) GROUP BY refit, lam, user_id),
tested AS (
    FROM ahead JOIN means USING (refit, lam)
    LEFT JOIN items USING (refit, lam, item_id) LEFT JOIN users USING (refit, lam, user_id))"""

CROSS_VALIDATED_LAMBDA = f"""
WITH lams(lam) AS ({LAM_GRID}),
folded AS (SELECT *, ((user_id::HUGEINT + item_id) % 5 + 5) % 5 AS fold FROM {TRAIN}, lams, range(5) refits(refit)),
past AS (FROM folded WHERE fold <> refit),
ahead AS (FROM folded WHERE fold = refit),
{_REFITS},
losses AS (
    SELECT lam, count(item_effect + user_effect) AS n, {rmse('mu + item_effect + user_effect')} AS rmse
    FROM lams LEFT JOIN tested USING (lam) GROUP BY lam)
SELECT *, {is_best('lam')} AS is_best FROM losses
"""

TEMPORAL_BACKTEST = f"""
WITH dated AS (SELECT *, year({RATED_AT})::INTEGER AS rated_in, 4.75::DOUBLE AS lam FROM {TRAIN} WHERE {IS_VALID_TIMESTAMP}),
past AS (FROM dated JOIN (SELECT DISTINCT rated_in AS refit FROM dated) ON rated_in < refit),
ahead AS (SELECT *, rated_in AS refit FROM dated),
{_REFITS}
SELECT refit AS test_year, n_fit, count(*) AS n, count(*) - count(item_effect + user_effect) AS n_cold,
       {rmse('mu')} AS rmse_mean,
       {rmse(clamp('mu + coalesce(item_effect, 0) + coalesce(user_effect, 0)'))} AS rmse_model
FROM tested GROUP BY refit, n_fit
"""


def _covered_tuning_rows_sql(keys: tuple[str, ...]) -> str:
    """Build a subquery of the tuning rows whose values for ``keys`` all occur in the training set."""
    filters = (
        f"EXISTS (FROM {add_features_sql(TRAIN)} t WHERE t.{key} IS NOT DISTINCT FROM h.{key})"
        for key in keys
    )
    return f"(SELECT user_id, item_id, rating, ts FROM {add_features_sql(TUNING)} h WHERE {' AND '.join(filters)})"


def _loss_sql(label_expr: str, keys: list[str]) -> str:
    metrics = f"count(*) AS n, {rmse('prediction')} AS rmse"
    return f"WITH {fit('m', keys)} SELECT {label_expr}, {metrics} FROM {score_rows_sql('m', 'holdout', keys)}"


EFFECT_ABLATION = (
    f"WITH holdout AS MATERIALIZED {_covered_tuning_rows_sql(ALL_KEYS)} "
    + union(
        [
            _loss_sql(
                f"'{name}' AS left_out",
                [key for key in ALL_KEYS if TERM_NAMES[key] != name],
            )
            for name in ("none", *TERM_NAMES.values())
        ]
    )
)

EFFECT_ORDER_COMPARISON = (
    f"WITH holdout AS MATERIALIZED {_covered_tuning_rows_sql(ID_KEYS)} "
    + union(
        [
            _loss_sql(
                f"'{','.join(map(TERM_NAMES.get, keys))}' AS fit_order", list(keys)
            )
            for keys in permutations(ALL_KEYS[:3])
        ]
    )
)

_GAINS = [
    f"SELECT '{name}' AS term, user_id, pow(rating - ({without_term}), 2) - pow(rating - ({with_term}), 2) AS gain FROM tested"
    for name, (without_term, with_term) in zip(
        TERM_NAMES.values(), pairwise(_PARTIAL_SUMS)
    )
]

EFFECT_SIGNIFICANCE = f"""
WITH {fit('m')},
tested AS MATERIALIZED (FROM {score_rows_sql('m', TUNING, ALL_KEYS)} WHERE {was_fitted_sql(ALL_KEYS)}),
gains AS (SELECT *, avg(gain) OVER (PARTITION BY term) AS mse_gain FROM ({union(_GAINS)})),
users AS (
    SELECT term, mse_gain, count(*) AS size, sum(gain - mse_gain) AS excess FROM gains GROUP BY term, mse_gain, user_id)
SELECT term, sum(size)::BIGINT AS n, count(*) AS n_users, mse_gain,
       sqrt(count(*) * var_samp(excess)) / sum(size) AS standard_error, mse_gain / nullif(standard_error, 0) AS z
FROM users GROUP BY term, mse_gain
"""
