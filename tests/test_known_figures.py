"""Check the models against independently computed values, using ratings derived from the sample order tables."""

import duckdb
import pytest

from halfstar.operators.comparison import fit_as_published, fit_on_mixed_sources
from halfstar.operators.effects import ITEM
from halfstar.operators.evaluation import summarize_error
from halfstar.operators.fitting import fit_effects
from halfstar.operators.scoring import score_holdout

# Synthetic ratings with injected movie, user and December effects, single-rating users and rarely rated movies.
RATINGS_AND_MOVIES_SQL = """
CREATE TABLE facts AS
SELECT CASE WHEN l_orderkey % 101 = 0 THEN 1000000 + l_orderkey * 10 + l_linenumber ELSE o_custkey END AS user_id,
       CASE WHEN l_orderkey % 103 <> 0 AND l_partkey % 10 = 9 THEN l_partkey % 9 ELSE l_partkey END AS item_id,
       least(10, greatest(1, item_id % 5 + user_id % 5 + l_quantity::INT % 5 + (month(l_shipdate) = 12)::INT
                             + CASE item_id % 7 WHEN 0 THEN 3 WHEN 1 THEN -4 ELSE 0 END)) / 2 AS rating,
       epoch(l_shipdate)::BIGINT AS ts
FROM lineitem JOIN orders ON l_orderkey = o_orderkey;

CREATE TABLE movies AS
SELECT p_partkey AS item_id, concat(p_name, ' ', p_brand, ' (', 1950 + p_size, ')') AS title,
       concat_ws('|', p_type, CASE p_partkey % 3 WHEN 1 THEN split_part(p_name, ' ', 2)
                                                 WHEN 2 THEN replace(p_name, ' ', '|') END) AS genres
FROM part;
"""

SAMPLE_SQL_TEMPLATE = """
CREATE TABLE {name}_draw AS
WITH breaks AS (SELECT min(rating) AS low, list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS qs FROM {rows}),
drawn AS (
    SELECT r.*, row_number() OVER (stratum ORDER BY md5(concat_ws(':', 1, '{name}', user_id, item_id, ts)), rating)
                <= ceil(count(*) OVER stratum * {fraction}::DOUBLE) AS drawn
    FROM {rows} r, breaks WINDOW stratum AS (PARTITION BY len([q FOR q IN qs IF q > low AND q < rating])))
SELECT *, drawn AND bool_or(NOT drawn) OVER (PARTITION BY user_id)
                AND bool_or(NOT drawn) OVER (PARTITION BY item_id) AS held_out
FROM drawn;
"""


@pytest.fixture(scope="module")
def sets(spark, data_root):
    with duckdb.connect() as connection:

        def create_split_table(name, source):
            connection.execute(
                f"CREATE TABLE {name} AS SELECT user_id, item_id, rating, ts FROM {source}"
            )

        for name in ("lineitem", "orders", "part"):
            connection.read_parquet(
                str(data_root / "sf0.001" / f"{name}.parquet")
            ).create_view(name)
        connection.execute(
            RATINGS_AND_MOVIES_SQL
            + SAMPLE_SQL_TEMPLATE.format(name="outer", rows="facts", fraction=0.1)
        )
        create_split_table("validation", "outer_draw WHERE held_out")
        create_split_table("dev", "outer_draw WHERE NOT held_out")
        connection.execute(
            SAMPLE_SQL_TEMPLATE.format(name="inner", rows="dev", fraction=0.2)
        )
        create_split_table("test", "inner_draw WHERE held_out")
        create_split_table("train", "inner_draw WHERE NOT drawn")
        table_names = ("movies", "validation", "dev", "test", "train")
        return {
            name: spark.createDataFrame(connection.table(name).to_arrow_table())
            for name in table_names
        }


def test_final_models_match_reference_rmse(sets):
    def evaluate_model(model):
        row = summarize_error(
            score_holdout(model, sets["validation"], sets["movies"], required=[ITEM])
        ).first()
        return pytest.approx((row.n, row.n_missing, row.rmse_scored), abs=1e-6)

    assert evaluate_model(
        fit_as_published(sets["dev"], sets["movies"], 2.856796, lam=1.0)
    ) == (598, 0, 0.677198)
    assert evaluate_model(
        fit_on_mixed_sources(sets["dev"], sets["train"], sets["movies"])
    ) == (598, 1, 0.704709)
    assert evaluate_model(fit_effects(sets["dev"], sets["movies"])) == (
        598,
        0,
        0.686943,
    )
