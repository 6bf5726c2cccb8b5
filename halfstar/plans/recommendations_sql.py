"""DuckDB SQL equivalents of the exact recommendation jobs. They use cross joins, so only suit small tables."""

from halfstar.plans.shared_sql import (
    ALL_KEYS,
    TRAIN,
    VALIDATION,
    clamp,
    fit,
    score_rows_sql,
)

TOP_RECOMMENDATIONS = f"""
WITH {fit('m', ALL_KEYS[:4])},
candidates AS (
    SELECT DISTINCT item_id, mu, item_id_effect + genres_effect + release_year_effect AS merit
    FROM {score_rows_sql('m', TRAIN, ALL_KEYS[:4])} WHERE item_id IN (SELECT item_id FROM movies))
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(merit, 9) DESC, item_id))::INTEGER AS rank,
       item_id, {clamp('mu + effect + merit')} AS prediction
FROM (FROM m_user_id, candidates) ANTI JOIN {TRAIN} USING (user_id, item_id)
QUALIFY rank <= 10
"""

RANKING_EVALUATION = f"""
WITH {fit('m', ['item_id'])},
relevant AS (
    SELECT DISTINCT user_id, item_id, true AS is_hit
    FROM {VALIDATION} ANTI JOIN {TRAIN} USING (user_id, item_id)
    WHERE rating >= 4 AND user_id IN (SELECT user_id FROM {TRAIN})),
users AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY user_id),
scores AS (
    SELECT 'popularity' AS method, item_id, n AS score FROM m_item_id
    UNION ALL SELECT 'movie_effect', item_id, round(effect, 9) FROM m_item_id),
lists AS MATERIALIZED (
    SELECT method, user_id, item_id,
           row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, item_id) AS rank
    FROM (FROM users, scores) ANTI JOIN {TRAIN} USING (user_id, item_id) QUALIFY rank <= 10),
methods(method) AS (VALUES ('popularity'), ('movie_effect')),
per_user AS (
    SELECT method, user_id, n_relevant, count(is_hit) AS hits,
           coalesce(sum(1 / log2(rank + 1)) FILTER (is_hit), 0) AS gain,
           list_sum([1 / log2(place + 2) FOR place IN range(least(n_relevant, 10))]) AS ideal_gain
    FROM (FROM users, methods) LEFT JOIN lists USING (method, user_id) LEFT JOIN relevant USING (user_id, item_id)
    GROUP BY method, user_id, n_relevant)
SELECT method, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10, avg(hits / n_relevant) AS recall_at_10,
       avg(gain / ideal_gain) AS ndcg_at_10,
       (SELECT count(DISTINCT item_id) FROM lists WHERE lists.method = methods.method) AS n_movies_shown
FROM methods LEFT JOIN per_user USING (method) GROUP BY method
"""
