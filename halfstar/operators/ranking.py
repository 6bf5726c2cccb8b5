"""Compute ranks, row positions and running totals without sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.joins import null_safe_join
from halfstar.sources.scratch import materialize

TOP_K = 10
MAX_ROWS_IN_ONE_TASK = 100_000
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROWS_PER_PARTITION_ID = 1 << 33


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank``.

    Spark applies the limit within each task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a skewed group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {k}")


def top_k_with_ties(
    rows: DataFrame, score_column: str, k: int, group: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` highest-scoring rows of each group, including ties, with their ``rank``.

    Only the top ``k`` scores are ranked and then joined back to the input, so tied rows stay distributed across the
    cluster regardless of their number.
    """
    top_scores = top_k_per_group(
        rows.select(*group, score_column), group, [F.desc(score_column)], k
    )
    ranks = top_scores.groupBy(*group, score_column).agg(F.min("rank").alias("rank"))
    return null_safe_join(
        rows, ranks if group else F.broadcast(ranks), [*group, score_column]
    )


def top_n_with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    n: int,
    rows_per_task: int = MAX_ROWS_IN_ONE_TASK,
) -> DataFrame:
    """Return the first ``n`` rows under a total ordering, each with its 0-based ``position``.

    If ``n`` is too large for one task, the rows are range-partitioned, sorted and numbered within each partition.
    The result is materialized because the range boundaries are sampled, then offset by the preceding partition sizes.
    """
    if n <= rows_per_task:
        position = (F.row_number().over(Window.orderBy(*order)) - 1).cast("long")
        return rows.orderBy(*order).limit(n).withColumn("position", position)
    indexed_df = rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    indexed_df = materialize(indexed_df, "sorted").withColumn(
        "_part", F.expr(f"_id DIV {ROWS_PER_PARTITION_ID}")
    )
    partition_sizes = indexed_df.groupBy("_part").count()
    offsets = partition_sizes.selectExpr(
        "_part", "sum(count) OVER (ORDER BY _part) - count AS _offset"
    )
    position = F.expr(f"_offset + _id % {ROWS_PER_PARTITION_ID} AS position")
    return (
        indexed_df.join(F.broadcast(offsets), "_part")
        .select(*rows.columns, position)
        .filter(f"position < {n}")
    )


def add_cumulative_count(
    counts: DataFrame, group: str, value_column: str, band: Column
) -> DataFrame:
    """Add the inclusive running total ``n_up_to`` and the group total ``n_total`` to counts ``n`` per group and value.

    :param band: buckets the values into a bounded number of ascending ranges. Each range is sorted independently,
        and only the per-range totals are combined in a single task.
    """
    banded_df = counts.withColumn("_band", band)
    band_offsets = (
        banded_df.groupBy(group, "_band")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            group,
            "_band",
            f"sum(n) OVER (PARTITION BY {group} ORDER BY _band) - n AS _n_before",
            f"sum(n) OVER (PARTITION BY {group}) AS n_total",
        )
    )
    running_total = f"_n_before + sum(n) OVER (PARTITION BY {group}, _band ORDER BY {value_column}) AS n_up_to"
    return banded_df.join(band_offsets, [group, "_band"]).selectExpr(
        *counts.columns, running_total, "n_total"
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order`` (nulls lowest). Uses map-side partial aggregation."""
    value_columns = [column for column in rows.columns if column not in keys]
    deduped_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("winner")
    )
    return deduped_df.select(
        *(column if column in keys else f"winner.{column}" for column in rows.columns)
    )
