"""DuckDB SQL equivalents of the exact similarity jobs. They compare all pairs, so only suit small tables."""

from halfstar.plans.shared_sql import (
    ID_KEYS,
    TRAIN,
    TUNING,
    clamp,
    fit,
    was_fitted_sql,
    score_rows_sql,
)

_SIMILARITIES = f"""{fit('m', ID_KEYS)},
entries AS MATERIALIZED (
    SELECT user_id, item_id, avg(rating - prediction) AS x
    FROM {score_rows_sql('m', TRAIN, ID_KEYS)} GROUP BY user_id, item_id),
units AS MATERIALIZED (
    SELECT user_id, item_id, x / norm AS x
    FROM (SELECT *, sqrt(sum(x * x) OVER (PARTITION BY item_id)) AS norm FROM entries) WHERE norm > 1e-9),
similarities AS MATERIALIZED (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common, sum(a.x * b.x) AS similarity
    FROM units a JOIN units b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id HAVING n_common >= 3 AND similarity > 1e-9)"""

MOVIE_NEIGHBOURS = f"""
WITH {_SIMILARITIES}
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id))::INTEGER AS rank,
       neighbour_id, n_common, similarity
FROM similarities QUALIFY rank <= 10
"""

NEIGHBOUR_PREDICTIONS = f"""
WITH {_SIMILARITIES},
also_rated AS MATERIALIZED (
    SELECT user_id, t.item_id, e.item_id AS neighbour_id, x
    FROM (SELECT DISTINCT user_id, item_id FROM tuning_ratings) t JOIN entries e USING (user_id)),
corrections AS (
    SELECT user_id, item_id, count(*) AS n, sum(similarity * x) / (sum(similarity) + 0.25) AS correction
    FROM also_rated JOIN similarities USING (item_id, neighbour_id) GROUP BY user_id, item_id)
SELECT user_id, item_id, rating, ts, coalesce(n, 0) AS n_neighbours,
       {clamp('s.prediction + coalesce(correction, 0)')} AS prediction
FROM {score_rows_sql('m', TUNING, ID_KEYS)} s LEFT JOIN corrections USING (user_id, item_id) WHERE {was_fitted_sql(ID_KEYS)}
"""

SHARED_AUDIENCES = f"""
WITH raters AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM (SELECT DISTINCT user_id, item_id FROM {TRAIN})
    QUALIFY size >= 10)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_common,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.size, b.size HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
"""
