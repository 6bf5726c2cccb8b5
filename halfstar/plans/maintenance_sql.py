"""DuckDB SQL equivalents of the upsert and point-in-time join jobs."""

from halfstar.plans.shared_sql import IS_VALID_RATING, TRAIN

RATINGS_UPSERT = f"""
WITH candidates AS (
    SELECT *, NULL::BIGINT AS event_id FROM {TRAIN}
    UNION ALL
    SELECT user_id, item_id, rating, ts, event_id FROM rating_feed WHERE {IS_VALID_RATING} OR rating IS NULL)
SELECT * FROM candidates
QUALIFY rating IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC)
"""

CATALOG_UPSERT = """
SELECT item_id, title, genres, change_id FROM movie_changes
QUALIFY NOT is_removal AND row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
UNION ALL
SELECT item_id, title, genres, NULL FROM movies ANTI JOIN movie_changes USING (item_id)
"""

CATALOG_AS_OF = """
SELECT event_id, user_id, e.item_id, rating, ts, change_id,
       coalesce(NOT is_removal, m.item_id IS NOT NULL) AS is_listed,
       CASE WHEN change_id IS NULL THEN m.title WHEN NOT is_removal THEN c.title END AS title,
       CASE WHEN change_id IS NULL THEN m.genres WHEN NOT is_removal THEN c.genres END AS genres
FROM rating_feed e
LEFT JOIN movies m ON m.item_id = e.item_id
LEFT JOIN movie_changes c ON c.item_id = e.item_id AND changed_at <= received_at
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, change_id DESC) = 1
"""
