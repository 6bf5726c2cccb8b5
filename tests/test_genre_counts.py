from halfstar.operators.clusters import count_genres
from halfstar.sources.tables import CATALOG_SCHEMA
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_physical_plan,
    settings,
)


def test_genre_counts_stay_bucketed_by_user_for_large_input(spark, table):
    ratings_df = spark.range(0, 6000, 1, 2).selectExpr(
        "id DIV 3 AS user_id", "id % 3 AS item_id", "3D AS rating"
    )
    catalog_df = table(
        [(0, "Zero", "A|B"), (1, "One", "A"), (2, "Two", None)], CATALOG_SCHEMA
    )
    with settings(spark, NO_BROADCAST_CONF):
        counts_df = count_genres(ratings_df, catalog_df)
        assert "Exchange" not in get_physical_plan(counts_df.groupBy("user_id").count())
    assert_same_rows(
        counts_df,
        [(user, *count) for user in range(2000) for count in (("A", 2), ("B", 1))],
    )
