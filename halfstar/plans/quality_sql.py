"""DuckDB SQL equivalents of the data quality audits."""

from halfstar.plans.quality import AUDITED_TABLES
from halfstar.plans.shared_sql import IS_VALID_RATING, count_if, union

_CHECKS = {
    "rows": "count(*)",
    "null_rating": count_if("rating IS NULL"),
    "off_scale": count_if(f"NOT {IS_VALID_RATING}"),
    "off_step": count_if(f"{IS_VALID_RATING} AND rating * 2 <> floor(rating * 2)"),
    "null_ts": count_if("ts IS NULL"),
    "unset_clock": count_if("ts <= 0"),
    "unlisted_movie": count_if("item_id NOT IN (SELECT item_id FROM movies)"),
    "surplus_copies": "count(*) - count(DISTINCT (user_id, item_id, rating, ts))",
    "surplus_pairs": "count(*) - count(DISTINCT (user_id, item_id))",
}

RATING_QUALITY_AUDIT = union(
    [
        f"SELECT '{table}' AS table_name, '{check_name}' AS check_name, {count_expr} AS n FROM {table}"
        for table in AUDITED_TABLES
        for check_name, count_expr in _CHECKS.items()
    ]
)

CATALOG_AUDIT = r"""
WITH described AS (
    SELECT m.*, string_split(genres, '|') AS tokens, count(*) OVER (PARTITION BY title) AS n_sharing,
           (SELECT count(*) FROM ratings r WHERE r.item_id = m.item_id) AS n_ratings
    FROM movies m),
problems AS (
    SELECT item_id,
           unnest([
               CASE WHEN title IS NULL OR title = '' THEN 'no_title' END,
               CASE WHEN title <> '' AND NOT regexp_full_match(right(title, 6), '\([0-9]{4}\)') THEN 'no_year' END,
               CASE WHEN title <> '' AND n_sharing > 1 THEN 'shared_title' END,
               CASE WHEN genres IS NULL OR genres = '' THEN 'no_genres' END,
               CASE WHEN genres <> '' AND (list_contains(tokens, '') OR list_unique(tokens) < len(tokens))
                    THEN 'bad_genres' END,
               CASE WHEN n_ratings = 0 THEN 'unrated' END]) AS problem,
           n_ratings
    FROM described)
SELECT * FROM problems WHERE problem IS NOT NULL
"""

# DuckDB has no Unicode case folding, so replace the two common characters for which it differs from lowercasing.
DUPLICATE_MOVIES = r"""
WITH described AS (
    SELECT item_id, title, (SELECT count(*) FROM ratings r WHERE r.item_id = m.item_id) AS n_ratings,
           lower(trim(regexp_replace(title, '[\s\pZ]+', ' ', 'g'), ' ')) AS lowered,
           nfc_normalize(replace(replace(lowered, 'ß', 'ss'), 'ς', 'σ')) AS folded
    FROM movies m)
SELECT item_id, title, n_ratings, first(item_id) OVER (PARTITION BY folded ORDER BY n_ratings DESC, item_id) AS main_id
FROM described WHERE folded <> '' QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""
