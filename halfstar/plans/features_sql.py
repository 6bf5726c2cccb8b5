"""DuckDB SQL reference implementations of the feature jobs."""

from halfstar.plans.shared_sql import RATED_AT, enrich_sql, add_features_sql

ENRICHED_RATINGS = f"SELECT * FROM {enrich_sql('ratings')}"

RATING_FEATURES = f"""
SELECT user_id, item_id, rating, ts, {RATED_AT} AS rated_at, rating_month, release_year FROM {add_features_sql('ratings')}
"""

PARSE_TIMESTAMPS = r"""
WITH texts AS (
    SELECT *, trim(client_time, ' ') AS text, left(regexp_replace(text, '\D', '', 'g'), 14) AS digits
    FROM score_requests),
parts AS (
    SELECT *, try_strptime(digits, '%Y%m%d%H%M%S') AS clock,
           CASE WHEN text[20] = '-' THEN -1 ELSE 1 END AS direction,
           coalesce(TRY_CAST(text[21:22] AS INTEGER), 0) AS zone_hours,
           coalesce(TRY_CAST(text[24:25] AS INTEGER), 0) AS zone_minutes
    FROM texts)
SELECT request_id, client_time,
       CASE WHEN regexp_full_match(text, '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d) \d\d:\d\d:\d\d|\d{14}'
                                         || '|\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
             AND year(clock) >= 1 AND lpad(strftime(clock, '%Y%m%d%H%M%S'), 14, '0') = digits
             AND zone_minutes < 60 AND 60 * zone_hours + zone_minutes <= 18 * 60
            THEN clock - to_minutes(direction * (60 * zone_hours + zone_minutes)) END AS parsed
FROM parts
"""
