"""Many-to-many joins that handle key skew on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

ROWS_PER_TILE = 1_000
TILE_COLUMNS = ("left_part", "right_part")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join two DataFrames, splitting each key's matches into tiles of up to about ``rows_per_tile ** 2`` rows."""
    left, right = assign_tiles(left, right, keys, rows_per_tile)
    return left.join(right, [*keys, *TILE_COLUMNS]).drop(*TILE_COLUMNS)


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Add :data:`TILE_COLUMNS` to both sides so that each pair of matching rows shares exactly one tile.

    Each side of a hot key is salted by row hash and replicated across all salts of the other side. The inputs are
    scanned twice; the first scan reads only the join keys.
    """
    keys_df = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = (
        F.count("*").alias("n"),
        F.count_if("is_left").alias("n_left"),
        F.expr("count_if(NOT is_left) AS n_right"),
    )
    hot_keys = (
        keys_df.groupBy(*keys)
        .agg(*counts)
        .filter(f"greatest(n_left, n_right) > {rows_per_tile}")
    )
    hot_keys = materialize(hot_keys, "large-keys")
    left, right = (
        lookup(df, hot_keys.drop("n"), keys, counts=hot_keys) for df in (left, right)
    )
    tiled_dfs = assign_tiles_by_counts(
        left, right, F.col("n_left"), F.col("n_right"), rows_per_tile
    )
    return tuple(df.drop("n_left", "n_right") for df in tiled_dfs)


def assign_tiles_by_counts(
    left: DataFrame,
    right: DataFrame,
    n_left: Column,
    n_right: Column,
    rows_per_tile: int = ROWS_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`assign_tiles` logic using precomputed per-key row counts. A null count marks a small key."""
    n_salts = [
        F.greatest(F.ceil(n / rows_per_tile), F.lit(1)) for n in (n_left, n_right)
    ]

    def salt_and_replicate(df: DataFrame, side: int, other_side: int) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), n_salts[side])
        other_salts = F.explode(F.sequence(F.lit(0), n_salts[other_side] - 1))
        return df.withColumn(TILE_COLUMNS[side], salt).withColumn(
            TILE_COLUMNS[other_side], other_salts
        )

    return salt_and_replicate(left, 0, 1), salt_and_replicate(right, 1, 0)
