import re

import pytest
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.tiles import assign_tiles, tiled_join
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
)

N_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: one third duplicate rows with key 0, another third with a null key."""
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(-2, N_ROWS, 2).selectExpr(
        "nullif(id, -2) AS key", "string(id) AS name"
    )


@pytest.mark.parametrize(
    ("how", "match_null"),
    [("left", True), ("left", False), ("inner", True), ("anti", False)],
)
def test_salted_join_matches_unsalted_join(spark, skewed, names, how, match_null):
    join_condition = (
        skewed.key.eqNullSafe(names.key) if match_null else skewed.key == names.key
    )
    expected = collect_rows(skewed.join(names, join_condition, how).drop(names.key))
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            lookup(skewed, names, "key", how, match_null=match_null), expected
        )


def test_hot_keys_are_spread_across_partitions(spark, skewed, names):
    with settings(
        spark,
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        joined_df = lookup(
            skewed, [names, names.withColumnRenamed("name", "alias")], "key"
        )
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.count("name"), F.count("alias")
        )
        assert max(row.n for row in partition_sizes_df.collect()) < N_ROWS / 5
        assert get_physical_plan(joined_df).count("SortMergeJoin") == 2
        assert get_physical_plan(joined_df).count("Exchange hashpartitioning(key#") == 1


@pytest.mark.parametrize(
    ("limit", "join"),
    [("1m", "BroadcastHash"), ("100k", "ShuffledHash"), ("10k", "SortMerge")],
)
def test_join_strategy_depends_on_lookup_table_size(spark, skewed, names, limit, join):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup(skewed, names, "key")
        assert f"{join}Join" in get_physical_plan(joined_df)
        assert collect_rows(joined_df.selectExpr("count(*)", "count(name)")) == [
            (N_ROWS, N_ROWS // 2)
        ]


def test_large_lookup_table_is_filtered_by_semi_join_before_shuffle(
    spark, table, names
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = lookup(
            table([(4,), (4,), (5,), (None,)], "key bigint"),
            names,
            "key",
            match_null=True,
        )
        assert re.search(
            r"Exchange hashpartitioning.*BroadcastHashJoin.*LeftSemi",
            get_physical_plan(joined_df),
            re.DOTALL,
        )
        assert_same_rows(joined_df, [(4, "4"), (4, "4"), (5, None), (None, "-2")])


def test_rejects_mismatched_join_key_types(skewed, names):
    with pytest.raises(TypeError, match="bigint"):
        lookup(skewed, names.selectExpr("int(key) AS key"), "key")


def test_key_skewed_on_both_sides_is_joined_in_bounded_tiles(spark):
    left_df = spark.range(300).selectExpr(
        "IF(id < 200, 0, nullif(id, 299)) AS key", "id AS a"
    )
    right_df = spark.range(300).selectExpr(
        "IF(id < 100, 0, nullif(id, 299)) AS key", "id AS b"
    )
    assert_same_rows(
        tiled_join(left_df, right_df, ["key"], rows_per_tile=20),
        left_df.join(right_df, "key").collect(),
    )
    for tiled_df in assign_tiles(left_df, right_df, ["key"], rows_per_tile=20):
        assert (
            tiled_df.groupBy("key", "left_part", "right_part")
            .count()
            .filter("count > 40")
            .isEmpty()
        )


def test_salted_join_preserves_existing_salt_column(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr("id % 2 AS key", "'mine' AS _salt")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup(
            df, spark.range(2).selectExpr("id AS key", "id + 10 AS value"), "key"
        )
        counts = joined_df.groupBy(*joined_df.columns).count().collect()
    assert sorted(counts) == [(0, "mine", 10, 1500), (1, "mine", 11, 1500)]
