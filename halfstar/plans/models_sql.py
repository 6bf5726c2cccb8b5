"""DuckDB SQL equivalents of the additive model's effect and prediction jobs."""

from halfstar.plans.shared_sql import (
    ALL_KEYS,
    ID_KEYS,
    GENRE_TOKENS,
    RATED_AT,
    TRAIN,
    TUNING,
    clamp,
    fit,
    was_fitted_sql,
    rmse,
    score_rows_sql,
    strict_rmse,
)

ITEM_EFFECTS, USER_EFFECTS, GENRE_EFFECTS, YEAR_EFFECTS, MONTH_EFFECTS = (
    f"WITH {fit('plain', ALL_KEYS[:n_terms], lams='SELECT 0')} SELECT {key}, n, effect FROM plain_{key}"
    for n_terms, key in enumerate(ALL_KEYS, start=1)
)

MEAN_MODEL = f"""
WITH {fit('m', ID_KEYS)}
SELECT (SELECT mu FROM m_settings) AS mu, count(*) AS n, {rmse('s.mu')} AS rmse
FROM {score_rows_sql('m', TUNING, ID_KEYS)} s WHERE {was_fitted_sql(ID_KEYS)}
"""

REGULARIZED_PREDICTIONS = f"""
WITH {fit('m')}
SELECT user_id, item_id, rating, ts, prediction FROM {score_rows_sql('m', TUNING, ALL_KEYS)} WHERE {was_fitted_sql(ID_KEYS)}
"""

CLAMPED_EVALUATION = f"""
SELECT count(*) AS n, (SELECT min(rating) FROM {TRAIN}) AS min_rating, (SELECT max(rating) FROM {TRAIN}) AS max_rating,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       count(*) FILTER (prediction < 0.5) AS n_below, count(*) FILTER (prediction > 5) AS n_above,
       {strict_rmse('prediction')} AS rmse_raw, {strict_rmse(clamp('prediction'))} AS rmse_clamped
FROM ({REGULARIZED_PREDICTIONS})
"""

BEST_AND_WORST_MOVIES = f"""
WITH {fit('m', ['item_id'])},
means AS (
    SELECT item_id, title, count(*) AS n, avg(rating) AS mean_rating, min(prediction) AS shrunk_mean
    FROM {score_rows_sql('m', TRAIN, ['item_id'])} LEFT JOIN movies USING (item_id) GROUP BY item_id, title)
SELECT side, means.*, (rank() OVER (PARTITION BY side ORDER BY direction * round(shrunk_mean, 9)))::INTEGER AS rank
FROM means, (VALUES ('best', -1), ('worst', 1)) sides(side, direction) QUALIFY rank <= 10
"""

_SCORED_BY_GENRE = f"(SELECT *, unnest({GENRE_TOKENS}) AS genre FROM {score_rows_sql('m', TRAIN, ID_KEYS)})"

SINGLE_GENRE_EFFECTS = f"""
WITH {fit('m', ID_KEYS)}
SELECT genre, count(*) AS n, sum(rating - mu) / (count(*) + 4.75) AS raw_effect,
       sum(rating - prediction) / (count(*) + 4.75) AS effect
FROM {_SCORED_BY_GENRE} GROUP BY genre
"""

USER_GENRE_AFFINITY = f"""
WITH {fit('m', ID_KEYS)}
SELECT user_id, genre, count(*) AS n, sum(rating - prediction) / (count(*) + 4.75) AS affinity
FROM {_SCORED_BY_GENRE} GROUP BY user_id, genre
"""

MOVIE_AGE_EFFECTS = f"""
WITH {fit('m')}
SELECT (year({RATED_AT}) - release_year)::INTEGER AS movie_age, count(*) AS n,
       sum(rating - prediction) / (count(*) + 4.75) AS effect
FROM {score_rows_sql('m', TRAIN, ALL_KEYS)} GROUP BY movie_age
"""
