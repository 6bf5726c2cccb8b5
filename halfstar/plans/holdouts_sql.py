"""DuckDB SQL reference implementations of the holdout jobs that do not use random sampling."""

from halfstar.plans.holdouts import SET_TABLES
from halfstar.plans.shared_sql import (
    IS_VALID_RATING,
    TRAIN,
    count_if,
    enrich_sql,
    union,
    valid_rows_sql,
)

HOLDOUT_COVERAGE = f"""
SELECT user_id, item_id, rating, ts,
       CASE WHEN known_user AND known_movie THEN 'covered' WHEN known_movie THEN 'new_user'
            WHEN known_user THEN 'new_movie' ELSE 'both_new' END AS status
FROM (SELECT *, user_id IN (SELECT user_id FROM {TRAIN}) AS known_user,
                item_id IN (SELECT item_id FROM {TRAIN}) AS known_movie
      FROM tuning_ratings)
"""

_RATINGS_BY_SPLIT = union(
    [
        f"SELECT '{name}' AS split, rating FROM {valid_rows_sql(table)}"
        for name, table in SET_TABLES.items()
    ]
)

SET_BALANCE = f"""
WITH rated AS ({_RATINGS_BY_SPLIT}),
cells AS (FROM (SELECT unnest({list(SET_TABLES)}) AS split), (SELECT DISTINCT rating FROM rated)),
counts AS (
    SELECT split, rating, coalesce(n, 0) AS n
    FROM cells LEFT JOIN (SELECT split, rating, count(*) AS n FROM rated GROUP BY ALL) USING (split, rating)),
shares AS (
    SELECT *, n / nullif(sum(n) OVER (PARTITION BY split), 0) AS share,
           sum(n) OVER (PARTITION BY split ORDER BY rating) / nullif(sum(n) OVER (PARTITION BY split), 0) AS cum_share
    FROM counts)
SELECT s.*, s.cum_share - t.cum_share AS gap FROM shares s JOIN shares t ON t.rating = s.rating AND t.split = 'train'
"""

SPLIT_STORE = union([f"""
        SELECT '{name}' AS split, count(*) AS n, {count_if(IS_VALID_RATING)} AS n_rated,
               coalesce(sum(rating) FILTER ({IS_VALID_RATING}), 0) AS rating_sum, min(ts) AS min_ts, max(ts) AS max_ts,
               count(*) - count(genres) AS n_null_genres, count(*) FILTER (genres = '') AS n_empty_genres,
               coalesce(sum(length(title)), 0)::BIGINT AS title_chars
        FROM {enrich_sql(table)}""" for name, table in SET_TABLES.items()])
