"""Shared fragments for the jobs' DuckDB SQL equivalents, written for readability rather than performance."""

from __future__ import annotations

from collections.abc import Sequence

ID_KEYS = ("item_id", "user_id")
ALL_KEYS = (*ID_KEYS, "genres", "release_year", "rating_month")
TERM_NAMES = dict(zip(ALL_KEYS, ("item", "user", "genres", "year", "month")))

IS_VALID_RATING = "rating BETWEEN 0.5 AND 5"
IS_VALID_TIMESTAMP = "ts BETWEEN 1 AND 253402300799"
RATED_AT = "CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(ts * 1000000) END"
RATING_MONTH = f"month({RATED_AT})::INTEGER"
GENRE_TOKENS = (
    "list_distinct(list_filter(string_split(genres, '|'), lambda token: token <> ''))"
)
GENRE_TOKENS_OR_NULL = (
    f"CASE WHEN len({GENRE_TOKENS}) > 0 THEN {GENRE_TOKENS} ELSE [NULL] END"
)
SCORE = """CASE WHEN rmse >= 0.9 THEN '5 points' WHEN rmse >= 0.8655 THEN '10 points'
                WHEN rmse >= 0.865 THEN '15 points' WHEN rmse >= 0.8649 THEN '20 points'
                WHEN rmse IS NOT NULL THEN '25 points' END"""
LAM_GRID = "SELECT range / 4 FROM range(41)"


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({expr}, ' ') AS BIGINT) END"


RELEASE_YEAR = f"({parse_integer_sql('left(right(title, 5), -1)')})::INTEGER"


def valid_rows_sql(rows: str) -> str:
    return f"(SELECT * FROM {rows} WHERE {IS_VALID_RATING})"


def enrich_sql(rows: str) -> str:
    return f"(SELECT r.*, title, genres FROM {rows} r LEFT JOIN movies USING (item_id))"


def add_features_sql(rows: str) -> str:
    return f"(SELECT *, {RELEASE_YEAR} AS release_year, {RATING_MONTH} AS rating_month FROM {enrich_sql(rows)})"


TRAIN = valid_rows_sql("ratings")
TUNING = valid_rows_sql("tuning_ratings")
VALIDATION = valid_rows_sql("validation_ratings")
DEVELOPMENT = valid_rows_sql("(FROM ratings UNION ALL FROM tuning_ratings)")


def clamp(expr: str) -> str:
    return f"CASE WHEN {expr} < 0.5 THEN 0.5 WHEN {expr} > 5 THEN 5 ELSE {expr} END"


def rmse(prediction: str) -> str:
    return f"sqrt(avg(pow({prediction} - rating, 2)))"


def strict_rmse(prediction: str) -> str:
    return f"CASE WHEN count({prediction}) = count(*) THEN {rmse(prediction)} END"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def union(queries: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def is_best(tie_breaker: str) -> str:
    return f"rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse NULLS LAST, {tie_breaker}) = 1"


def was_fitted_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key}_n IS NOT NULL" for key in keys)


def settings_cte(model: str, lams: str = "SELECT 4.75", mean_of: str = TRAIN) -> str:
    """Build the CTE with the global mean and one row per lambda, which the model's other CTEs reference."""
    mean = f"(SELECT avg(rating) FROM {mean_of})"
    return f"{model}_settings AS (SELECT lam::DOUBLE AS lam, {mean} AS mu FROM ({lams}) t(lam))"


def score_rows_sql(model: str, rows: str, keys: Sequence[str]) -> str:
    """Build a subquery scoring each row per lambda, with per-key counts and effects, ``prediction``, ``fallback``."""
    columns = "".join(
        f"e_{key}.n AS {key}_n, e_{key}.effect AS {key}_effect, " for key in keys
    )
    joins = " ".join(
        f"LEFT JOIN {model}_{key} e_{key} ON e_{key}.lam = r.lam AND e_{key}.{key} IS NOT DISTINCT FROM r.{key}"
        for key in keys
    )
    prediction = " + ".join(["mu", *(f"e_{key}.effect" for key in keys)])
    fallback = " + ".join(["mu", *(f"coalesce(e_{key}.effect, 0)" for key in keys)])
    return f"""(SELECT r.*, {columns}{prediction} AS prediction, {fallback} AS fallback
                FROM (SELECT * EXCLUDE (title) FROM {add_features_sql(rows)}, {model}_settings) r {joins})"""


def effect_cte(model: str, rows: str, key: str, prior_keys: Sequence[str]) -> str:
    """Build the CTE that fits the effects of ``key`` on the residuals left by ``prior_keys``."""
    return f"""{model}_{key} AS MATERIALIZED (
        SELECT lam, {key}, count(*) AS n, sum(rating - prediction) / (count(*) + lam) AS effect
        FROM {score_rows_sql(model, rows, prior_keys)} GROUP BY lam, {key})"""


def fit(
    model: str,
    keys: Sequence[str] = ALL_KEYS,
    rows: str = TRAIN,
    lams: str = "SELECT 4.75",
) -> str:
    """Build all CTEs for a model: its settings, followed by one effect CTE per key."""
    effect_ctes = (effect_cte(model, rows, key, keys[:i]) for i, key in enumerate(keys))
    return ",\n".join([settings_cte(model, lams, rows), *effect_ctes])
