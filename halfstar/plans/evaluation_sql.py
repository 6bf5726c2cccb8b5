"""DuckDB SQL reference implementations of the exact (non-approximate) evaluation jobs."""

from halfstar.plans.selection_sql import SWEEP
from halfstar.plans.shared_sql import (
    ALL_KEYS,
    DEVELOPMENT,
    ID_KEYS,
    GENRE_TOKENS_OR_NULL,
    SCORE,
    TRAIN,
    TUNING,
    VALIDATION,
    clamp,
    effect_cte,
    fit,
    was_fitted_sql,
    rmse,
    score_rows_sql,
    settings_cte,
    strict_rmse,
)

_FINAL_METRICS = f"count(*) AS n, count(*) - count(prediction) AS n_missing, {strict_rmse(clamp('prediction'))} AS rmse"

FINAL_CONSISTENT = f"""
WITH {fit('m', rows=DEVELOPMENT)}
SELECT (SELECT mu FROM m_settings) AS mu, {_FINAL_METRICS}
FROM {score_rows_sql('m', VALIDATION, ALL_KEYS)} WHERE {was_fitted_sql(ID_KEYS)}
"""

PUBLISHED_MODEL = f"""{SWEEP},
{settings_cte('m', 'SELECT lam FROM tuned', mean_of=TRAIN)},
{', '.join(effect_cte('m', DEVELOPMENT, ALL_KEYS[position], ALL_KEYS[:position]) for position in range(4))},
{effect_cte('m', DEVELOPMENT, 'rating_month', ['item_id', 'user_id', 'release_year'])}"""

FINAL_AS_PUBLISHED = f"""
WITH {PUBLISHED_MODEL},
figures AS (SELECT {_FINAL_METRICS} FROM {score_rows_sql('m', VALIDATION, ALL_KEYS)} WHERE {was_fitted_sql(ID_KEYS)})
SELECT mu, lam, figures.*, {SCORE} AS score FROM m_settings, figures
"""

FINAL_MIXED_SOURCES = f"""
WITH {fit('m', ['item_id'], DEVELOPMENT)},
{', '.join(effect_cte('m', TRAIN, ALL_KEYS[position], ALL_KEYS[:position]) for position in range(1, 4))}
SELECT (SELECT mu FROM m_settings) AS mu, {_FINAL_METRICS}, {rmse(clamp('prediction'))} AS rmse_scored
FROM {score_rows_sql('m', VALIDATION, ALL_KEYS[:4])}
WHERE user_id IN (SELECT user_id FROM {DEVELOPMENT}) AND item_id IN (SELECT item_id FROM {DEVELOPMENT})
"""

VALIDATION_PREDICTIONS = f"""
WITH {fit('m')}
SELECT user_id, item_id, genres, rating, {clamp('prediction')} AS clamped
FROM {score_rows_sql('m', VALIDATION, ALL_KEYS)} WHERE {was_fitted_sql(ALL_KEYS)}
"""

ERROR_BY_GENRE = f"""
SELECT genre, count(*) AS n, {rmse('clamped')} AS rmse, avg(abs(clamped - rating)) AS mae,
       avg(clamped - rating) AS mean_error
FROM (SELECT *, unnest({GENRE_TOKENS_OR_NULL}) AS genre FROM ({VALIDATION_PREDICTIONS})) GROUP BY genre
"""

PREDICTION_CALIBRATION = f"""
SELECT bin_center, count(*) AS n, avg(clamped) AS mean_prediction, avg(rating) AS mean_rating, {rmse('clamped')} AS rmse
FROM ({VALIDATION_PREDICTIONS})
JOIN (SELECT range / 4 AS bin_center FROM range(2, 21))
    ON clamped > bin_center - 0.125 AND clamped <= bin_center + 0.125
GROUP BY bin_center
"""

ERROR_BY_SUPPORT = f"""
WITH {fit('m', ID_KEYS, lams='VALUES (0), (4.75)')}
SELECT pow(10, floor(log10(item_id_n)))::BIGINT AS movie_support,
       pow(10, floor(log10(user_id_n)))::BIGINT AS user_support,
       count(*) FILTER (lam = 0) AS n,
       {rmse('CASE WHEN lam = 0 THEN prediction END')} AS rmse_plain,
       {rmse('CASE WHEN lam > 0 THEN prediction END')} AS rmse_shrunk
FROM {score_rows_sql('m', TUNING, ID_KEYS)} WHERE {was_fitted_sql(ID_KEYS)} GROUP BY movie_support, user_support
"""

COLD_START_EVALUATION = f"""
WITH {fit('m')}
SELECT CASE WHEN {was_fitted_sql(ID_KEYS)} THEN 'covered' WHEN item_id_n > 0 THEN 'new_user'
            WHEN user_id_n > 0 THEN 'new_movie' ELSE 'both_new' END AS status,
       count(*) AS n, {rmse('mu')} AS rmse_mean, {rmse(clamp('fallback'))} AS rmse_model
FROM {score_rows_sql('m', VALIDATION, ALL_KEYS)} GROUP BY status
"""

HOLDOUT_LEAKAGE = f"""
SELECT CASE WHEN list_contains(given, rating) THEN 'same_rating' WHEN given IS NOT NULL THEN 'same_pair'
            ELSE 'none' END AS overlap,
       count(*) AS n, {rmse('clamped')} AS rmse
FROM ({VALIDATION_PREDICTIONS})
LEFT JOIN (SELECT user_id, item_id, list(rating) AS given FROM {TRAIN} GROUP BY ALL) USING (user_id, item_id)
GROUP BY overlap
"""

RATING_NOISE_FLOOR = f"""
WITH repeated AS (
    SELECT (user_id, item_id) AS pair, rating - avg(rating) OVER same AS deviation,
           min(rating) OVER same < max(rating) OVER same AS changed
    FROM (SELECT DISTINCT * FROM {TRAIN}) WINDOW same AS (PARTITION BY user_id, item_id) QUALIFY count(*) OVER same > 1)
SELECT count(DISTINCT pair) AS n_pairs, count(DISTINCT pair) FILTER (changed) AS n_changed,
       sqrt(sum(deviation * deviation) / (count(*) - n_pairs)) AS noise_rmse
FROM repeated
"""
