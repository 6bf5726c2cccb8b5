"""DuckDB SQL reference implementations of the exact (non-approximate) exploration jobs."""

from halfstar.plans.shared_sql import (
    IS_VALID_TIMESTAMP,
    GENRE_TOKENS,
    GENRE_TOKENS_OR_NULL,
    RATED_AT,
    TRAIN,
    enrich_sql,
    add_features_sql,
    union,
)

_FACTS = enrich_sql("ratings")
_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}

TABLE_PROFILE = union(
    [
        f"""SELECT '{split}' AS split, '{column}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
                   count(*) AS n_rows, count(*) - count({column}) AS n_null
            FROM {enrich_sql(table)}"""
        for split, table in (("dev", "ratings"), ("validation", "validation_ratings"))
        for position, (column, data_type) in enumerate(_TYPES.items(), start=1)
    ]
)

COLUMN_SUMMARY = union(
    [
        (
            f"""SELECT '{column}' AS column_name, count(*) AS n, count(*) - count(x) AS n_missing, min(x) AS min_value,
                   quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
                   quantile_cont(x, 0.75) AS q3, max(x) AS max_value
            FROM (SELECT CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END AS x FROM ratings)"""
            if data_type != "string"
            else f"SELECT '{column}', count(*), count(*) - count({column}){', NULL' * 6} FROM {_FACTS}"
        )
        for column, data_type in _TYPES.items()
    ]
)

DISTINCT_COUNTS = f"""
SELECT count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users,
       count(DISTINCT [title]) AS n_titles, count(DISTINCT [genres]) AS n_genre_strings
FROM {_FACTS}
"""

RATING_HISTOGRAM = f"""
WITH bins AS (
    SELECT bin_center, count(rating) AS n, min(rating) AS min_rating, max(rating) AS max_rating
    FROM (SELECT range / 4 AS bin_center FROM range(2, 21))
    LEFT JOIN {TRAIN} ON rating > bin_center - 0.125 AND rating <= bin_center + 0.125
    GROUP BY bin_center)
SELECT * FROM bins
QUALIFY bin_center BETWEEN min(bin_center) FILTER (n > 0) OVER () AND max(bin_center) FILTER (n > 0) OVER ()
"""

TOP_TITLES = f"""
SELECT title, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS rank
FROM {_FACTS} GROUP BY title QUALIFY rank <= 10
"""

TOP_TITLES_PER_GENRE = f"""
SELECT genre, title, count(*) AS n, (rank() OVER (PARTITION BY genre ORDER BY count(*) DESC))::INTEGER AS rank
FROM (SELECT unnest({GENRE_TOKENS}) AS genre, title FROM {_FACTS}) GROUP BY genre, title QUALIFY rank <= 10
"""

GENRE_POPULARITY = f"""
SELECT genre, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS rank
FROM (SELECT unnest(coalesce(string_split(genres, '|'), [NULL])) AS genre FROM {_FACTS}) GROUP BY genre
"""

FREQUENT_TITLES = f"""
SELECT title, count(*) AS n_estimate, (SELECT count(*) FROM ratings) AS n_total
FROM {_FACTS} GROUP BY title HAVING 500 * count(*) >= (SELECT count(*) FROM ratings)
"""

EXPLORATION_REPORT = union(
    [
        "SELECT 'rows' AS section, 'dev' AS label, count(*) AS n FROM ratings",
        "SELECT 'rows', 'validation', count(*) FROM validation_ratings",
        "SELECT 'distinct', 'movies', count(DISTINCT item_id) FROM ratings",
        "SELECT 'distinct', 'users', count(DISTINCT user_id) FROM ratings",
        f"SELECT 'top_title', title, n FROM ({TOP_TITLES})",
        f"SELECT 'genre', genre, n FROM ({GENRE_POPULARITY})",
        f"SELECT 'histogram', printf('%.2f', bin_center), n FROM ({RATING_HISTOGRAM})",
    ]
)

MOVIE_RATING_STATS = f"""
SELECT item_id, title, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       median(rating) AS median_rating, stddev_samp(rating) AS sd_rating,
       sum(count(*)) OVER (ORDER BY count(*) DESC) / sum(count(*)) OVER () AS head_share
FROM {enrich_sql(TRAIN)} GROUP BY item_id, title
"""

USER_ACTIVITY = f"""
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating, count(*) FILTER (rating IN (1, 2, 3, 4, 5)) AS n_whole_stars,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts::HUGEINT - (ts % 86400 + 86400) % 86400) AS n_days
FROM {TRAIN} GROUP BY user_id
"""

_TOTALS = """count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_movies,
             avg(rating) AS mean_rating"""

GENRE_YEAR_TOTALS = f"""
WITH facts AS (FROM {add_features_sql(TRAIN)}), labelled AS (SELECT *, unnest({GENRE_TOKENS_OR_NULL}) AS genre FROM facts)
SELECT 'genre_year' AS level, genre, release_year, {_TOTALS} FROM labelled GROUP BY genre, release_year
UNION ALL SELECT 'genre', genre, NULL, {_TOTALS} FROM labelled GROUP BY genre
UNION ALL SELECT 'year', NULL, release_year, {_TOTALS} FROM facts GROUP BY release_year
UNION ALL SELECT 'all', NULL, NULL, {_TOTALS} FROM facts HAVING count(*) > 0
"""

MONTHLY_RATING_TREND = f"""
WITH dated AS (
    SELECT *, date_trunc('month', {RATED_AT})::DATE AS month_start FROM {TRAIN} WHERE {IS_VALID_TIMESTAMP}),
months AS (
    SELECT month_start, count(*) AS n, count(DISTINCT user_id) AS n_users,
           count(DISTINCT user_id) FILTER (month_start = first_month) AS n_new_users, avg(rating) AS mean_rating,
           count(*) FILTER (rating IN (0.5, 1.5, 2.5, 3.5, 4.5)) AS n_half_stars
    FROM (SELECT *, min(month_start) OVER (PARTITION BY user_id) AS first_month FROM dated) GROUP BY month_start)
SELECT m.*, (SELECT sum(p.n * p.mean_rating) / sum(p.n) FROM months p
             WHERE date_diff('month', p.month_start, m.month_start) BETWEEN 0 AND 11) AS trailing_mean
FROM months m
"""
