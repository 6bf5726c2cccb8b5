"""Find movie pairs whose audiences (sets of raters) have a high Jaccard similarity.

The most active users dominate the cost of comparing audiences, but a qualifying pair shares too many users for the
overlap to consist of them alone. Candidates are therefore generated from each movie's less active raters (its prefix),
and only those pairs are verified in full. This is prefix filtering for set-similarity joins (Bayardo, Ma and Srikant,
2007), which produces no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql_text import sql_double
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.co_rating import (
    compute_co_rating_products,
    find_common_members,
    join_movie_attributes,
)
from halfstar.operators.joins import choose_bucket_count, lookup
from halfstar.sources.scratch import materialize

MIN_AUDIENCE = 10
MIN_JACCARD = 0.3
# Shared prefix users required for a candidate pair. A lower value would admit many pairs that overlap by chance.
MIN_PREFIX_MATCHES = 3


def find_shared_audiences(
    ratings: DataFrame, min_jaccard: float = MIN_JACCARD, min_size: int = MIN_AUDIENCE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` meeting both thresholds, with their ``n_common`` and ``jaccard``."""
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    min_matches = max(1, min(MIN_PREFIX_MATCHES, int(min_jaccard * min_size)))
    activity_df = _add_activity_levels(
        ratings.filter(is_in_rating_range()).select("user_id", "item_id")
    )
    raters = activity_df.drop("level")

    # The required overlap is lowest when a movie is paired with the smallest eligible audience.
    min_other_size = f"greatest({min_size}, {sql_double(min_jaccard)} * size)"
    max_suffix_size = (
        f"{_min_overlap_sql('size', min_other_size, min_jaccard)} - {min_matches}"
    )
    movies = materialize(
        _compute_audience_prefixes(activity_df, max_suffix_size).filter(
            f"size >= {min_size}"
        ),
        "audiences",
    )
    prefix_df = lookup(
        activity_df, movies, "item_id", "inner", keys_from=raters
    ).filter("level <= last_level")
    prefix_df = materialize(
        prefix_df.selectExpr("user_id", "item_id", "1D AS x"), "quiet-raters"
    )

    # Any shared users not counted yet are all in the suffix of the movie with the lower last_level.
    max_overlap = "least(n_common + greatest(size_a - n_raters_a, size_b - n_raters_b), size_a, size_b)"
    candidates = (
        join_movie_attributes(
            compute_co_rating_products(prefix_df, min_matches),
            movies.drop("last_level"),
        )
        .filter(f"{max_overlap} >= {_min_overlap_sql('size_a', 'size_b', min_jaccard)}")
        .selectExpr(
            "item_a AS left_id",
            "item_b AS right_id",
            "size_a AS left_size",
            "size_b AS right_size",
        )
    )
    member_dfs = (raters.toDF("member", "left_id"), raters.toDF("member", "right_id"))
    overlaps = (
        find_common_members(materialize(candidates, "candidates"), *member_dfs)
        .groupBy(*candidates.columns)
        .count()
    )
    jaccard = "count / (left_size + right_size - count) AS jaccard"
    pairs = overlaps.selectExpr(
        "left_id AS item_a", "right_id AS item_b", "count AS n_common", jaccard
    )
    return pairs.filter(f"jaccard >= {sql_double(min_jaccard)}")


def _add_activity_levels(user_items: DataFrame) -> DataFrame:
    """Deduplicate user-movie pairs, add each user's log-scale activity ``level`` and materialize the result.

    Bucketing users into at most a few hundred levels avoids having to sort any movie's raters.
    """
    level_sql = "int(4 * log2({})) AS level".format
    if n_partitions := choose_bucket_count(user_items, "user_id"):
        raters = user_items.repartition(n_partitions, "user_id").distinct()
        return materialize(
            raters.selectExpr("*", level_sql("count(*) OVER (PARTITION BY user_id)")),
            "levelled-raters",
        )
    raters = materialize(user_items.distinct(), "raters")
    levels = materialize(
        raters.groupBy("user_id").agg(F.expr(level_sql("count(*)"))), "activity"
    )
    return materialize(lookup(raters, levels, "user_id"), "levelled-raters")


def _min_overlap_sql(size_a: str, size_b: str, min_jaccard: float) -> str:
    """Build SQL for the minimum overlap needed to reach ``min_jaccard``. Floating-point error can only lower it."""
    return f"ceil({sql_double(min_jaccard / (1 + min_jaccard) * (1 - 1e-9))} * ({size_a} + {size_b}))"


def _compute_audience_prefixes(
    activity_df: DataFrame, max_suffix_size: str
) -> DataFrame:
    """Return each movie's audience ``size`` and its prefix: the ``n_raters`` least active, up to ``last_level``."""
    return (
        activity_df.groupBy("item_id", "level")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY item_id) AS size",
            "sum(count) OVER (PARTITION BY item_id ORDER BY level DESC) AS n_from_level",
        )
        .filter(f"n_from_level > {max_suffix_size}")
        .groupBy("item_id", "size")
        .agg(F.max("level").alias("last_level"), F.sum("count").alias("n_raters"))
    )
