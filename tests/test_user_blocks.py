"""Tests for alternating user and movie refits on ratings packed into user blocks."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar.operators import user_blocks
from halfstar.operators.user_blocks import in_user_blocks


def test_movie_partition_count_scales_with_movies_not_user_blocks(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    ratings_df = spark.range(0, 200 * n_cores, 1, 2).selectExpr(
        "id AS user_id", "id % 100 AS item_id", "3D AS rating"
    )
    monkeypatch.setattr(user_blocks, "MAX_RATINGS_PER_BLOCK", 100)
    with in_user_blocks(ratings_df, "rating") as blocks:
        assert (blocks.n_blocks, blocks.n_shelves) == (2 * n_cores, n_cores)
    monkeypatch.setattr(user_blocks, "MAX_MOVIES_PER_SHELF", 1)
    with in_user_blocks(ratings_df, "rating") as blocks:
        assert blocks.n_shelves > 90
