"""DuckDB SQL equivalents of the serving jobs' results."""

from halfstar.plans.evaluation_sql import PUBLISHED_MODEL
from halfstar.plans.maintenance_sql import CATALOG_UPSERT, RATINGS_UPSERT
from halfstar.plans.shared_sql import (
    ALL_KEYS,
    ID_KEYS,
    TERM_NAMES,
    TRAIN,
    VALIDATION,
    clamp,
    fit,
    was_fitted_sql,
    rmse,
    score_rows_sql,
    strict_rmse,
    union,
    valid_rows_sql,
)

N_UNSEEN = " + ".join(f"({key}_n IS NULL)::INTEGER" for key in ALL_KEYS)

MODEL_STORE = f"WITH {fit('m')} " + union(
    [
        *(
            f"SELECT '{name}' AS term, {key}::VARCHAR AS key_value, n, effect FROM m_{key}"
            for key, name in TERM_NAMES.items()
        ),
        *(
            f"SELECT '{name}', NULL, (SELECT count(*) FROM {TRAIN}), {name} FROM m_settings"
            for name in ("mu", "lam")
        ),
    ]
)

BATCH_SCORING = f"""
WITH {fit('m')}
SELECT request_id, user_id, item_id, {N_UNSEEN} AS n_unseen,
       {clamp('s.prediction')} AS prediction, {clamp('s.fallback')} AS fallback
FROM {score_rows_sql('m', 'score_requests', ALL_KEYS)} s
"""

TUNED_MODEL_SERVING = f"""
WITH {PUBLISHED_MODEL}
SELECT request_id, user_id, item_id, {N_UNSEEN} AS n_unseen, {clamp('s.fallback')} AS prediction, mu, lam,
       (SELECT {strict_rmse(clamp('v.prediction'))} FROM {score_rows_sql('m', VALIDATION, ALL_KEYS)} v
        WHERE {was_fitted_sql(ID_KEYS)}) AS validation_rmse
FROM {score_rows_sql('m', 'score_requests', ALL_KEYS)} s
"""

HISTORY_AND_FEED = valid_rows_sql(
    "(FROM ratings UNION ALL SELECT user_id, item_id, rating, ts FROM (SELECT DISTINCT * FROM rating_feed))"
)

MODEL_REFRESH = f"WITH {fit('old', ID_KEYS)}, {fit('new', ID_KEYS, HISTORY_AND_FEED)} " + union(
    [
        f"""SELECT '{TERM_NAMES[key]}' AS term, {key} AS key_id, coalesce(was.n, 0) AS n_old, now.n AS n_new,
                   was.effect AS effect_old, now.effect AS effect_new
            FROM new_{key} now LEFT JOIN old_{key} was USING ({key})"""
        for key in ID_KEYS
    ]
)


def _evaluate_model_sql(role: str, ratings: str, catalog: str) -> str:
    return f"""
    WITH movies AS (FROM {catalog}), {fit('m', rows=ratings)}
    SELECT '{role}' AS model, (SELECT count(*) FROM {ratings}) AS n_fit, (SELECT mu FROM m_settings) AS mu,
           count(*) AS n, {rmse(clamp('fallback'))} AS rmse
    FROM {score_rows_sql('m', 'trial', ALL_KEYS)}"""


_IN_TRIAL = "{}::DATE > (SELECT last_day - 7 FROM feed_end)"

MODEL_PROMOTION = f"""
WITH feed_end AS (SELECT max(received_at)::DATE AS last_day FROM rating_feed),
trial AS (SELECT DISTINCT * FROM {valid_rows_sql('rating_feed')} WHERE {_IN_TRIAL.format('received_at')}),
early_feed AS (FROM rating_feed WHERE NOT {_IN_TRIAL.format('received_at')}),
early_changes AS (FROM movie_changes WHERE ({_IN_TRIAL.format('changed_at')}) IS NOT TRUE),
old_movies AS MATERIALIZED (FROM movies),
new_ratings AS MATERIALIZED ({RATINGS_UPSERT.replace('rating_feed', 'early_feed')}),
new_movies AS MATERIALIZED ({CATALOG_UPSERT.replace('movie_changes', 'early_changes')}),
serving AS ({_evaluate_model_sql('serving', TRAIN, 'old_movies')}),
candidate AS ({_evaluate_model_sql('candidate', 'new_ratings', 'new_movies')}),
decision AS (SELECT coalesce(serving.rmse - candidate.rmse > 1e-9, false) AS has_won FROM serving, candidate)
SELECT serving.*, NOT has_won AS is_current FROM serving, decision
UNION ALL
SELECT candidate.*, has_won FROM candidate, decision
"""
