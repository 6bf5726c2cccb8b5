"""DuckDB reference queries for the expected output of each stream once all input is processed."""

from halfstar.plans.serving_sql import BATCH_SCORING, HISTORY_AND_FEED
from halfstar.plans.shared_sql import (
    ALL_KEYS,
    ID_KEYS,
    GENRE_TOKENS_OR_NULL,
    IS_VALID_RATING,
    RATED_AT,
    clamp,
    enrich_sql,
    add_features_sql,
    fit,
    rmse,
    score_rows_sql,
    valid_rows_sql,
)

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
_IS_ON_TIME = "coalesce(epoch_us(received_at) - ts::HUGEINT * 1000000 BETWEEN 0 AND 172800000000, false)"
_VALID_ON_TIME_EVENTS = f"(FROM {valid_rows_sql(_DISTINCT_EVENTS)} WHERE {_IS_ON_TIME})"

LATE_EVENTS = f"FROM {_DISTINCT_EVENTS} WHERE NOT {_IS_ON_TIME}"

ENRICHED_FEED = f"""
SELECT event_id, user_id, item_id, rating, ts, title, genres, release_year, rating_month FROM {add_features_sql(_DISTINCT_EVENTS)}
"""

CURRENT_RATINGS = f"""
WITH standing AS (
    FROM rating_feed WHERE {IS_VALID_RATING} OR rating IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1)
SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating FROM standing WHERE rating IS NOT NULL GROUP BY item_id
"""

TOP_TITLES = f"""
SELECT title, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS rank
FROM {enrich_sql(valid_rows_sql(_DISTINCT_EVENTS))} GROUP BY title QUALIFY rank <= 10
"""

TRENDING_MOVIES = f"""
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id))::INTEGER AS rank,
       item_id, count(*) AS n
FROM (SELECT ({RATED_AT})::DATE - days_back::INTEGER AS window_start, item_id FROM {_VALID_ON_TIME_EVENTS}, range(7) t(days_back))
GROUP BY window_start, item_id QUALIFY rank <= 10
"""

GENRE_DAILY_COUNTS = f"""
SELECT ({RATED_AT})::DATE AS rating_day, genre, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT *, unnest({GENRE_TOKENS_OR_NULL}) AS genre FROM {enrich_sql(_VALID_ON_TIME_EVENTS)}) GROUP BY rating_day, genre
"""

ITEM_EFFECTS = f"""
WITH {fit('m', ['item_id'], HISTORY_AND_FEED)} SELECT item_id, n, mu, effect FROM m_item_id, m_settings
"""

REQUEST_SCORES = f"SELECT request_id, user_id, item_id, fallback AS prediction FROM ({BATCH_SCORING})"

DAILY_ERRORS = f"""
WITH {fit('m', ID_KEYS)}
SELECT received_at::DATE AS received_day, count(*) AS n, count(*) - count(item_id_n + user_id_n) AS n_cold,
       {rmse(clamp('fallback'))} AS rmse, avg({clamp('fallback')} - rating) AS mean_error
FROM {score_rows_sql('m', valid_rows_sql(_DISTINCT_EVENTS), ID_KEYS)} GROUP BY received_day
"""

REQUEST_OUTCOMES = f"""
SELECT request_id, event_id, rating, e.ts - q.ts AS wait_seconds
FROM score_requests q
LEFT JOIN {_VALID_ON_TIME_EVENTS} e ON e.user_id = q.user_id AND e.item_id = q.item_id AND e.ts::HUGEINT - q.ts BETWEEN 0 AND 86400
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.ts, event_id) = 1
"""

PREDICTIONS_WITHOUT_LEARNING = f"""
WITH {fit('m')} SELECT DISTINCT event_id, {clamp('fallback')}
FROM {score_rows_sql('m', 'rating_feed', ALL_KEYS)} WHERE {IS_VALID_RATING}
"""
