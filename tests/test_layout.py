from halfstar.operators.layout import laid_out


def test_movie_is_routed_to_each_partition_once(spark):
    with laid_out(
        spark.range(0, 5000, 1, 2).selectExpr(
            "id AS user_id", "7L AS item_id", "3D AS rating"
        )
    ) as layout:
        assert layout.routes.count() == layout.n_partitions == 2
