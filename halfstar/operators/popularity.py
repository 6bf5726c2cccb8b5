"""Rank titles and genres by rating count.

All functions take ``movie_counts``, the output of :func:`halfstar.operators.catalog.count_by_movie`.
Strings are compared exactly, movies with the same title are grouped together, and null counts as a regular title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalog import genre_labels, genre_tokens
from halfstar.operators.ranking import TOP_K, top_k_with_ties

MIN_FREQUENT_SHARE = 0.002


def count_by_title(movie_counts: DataFrame) -> DataFrame:
    return movie_counts.groupBy("title").agg(F.sum("n").alias("n"))


def top_titles(movie_counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return ``title``, ``n`` and ``rank`` for the ``k`` most-rated titles, including ties."""
    return top_k_with_ties(count_by_title(movie_counts), "n", k)


def rank_top_titles_per_genre(movie_counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank titles as in :func:`top_titles`, within each ``genre``. Movies without a genre are excluded."""
    exploded_df = movie_counts.withColumn(
        "genre", F.explode(genre_labels(F.col("genres")))
    )
    return top_k_with_ties(
        exploded_df.groupBy("genre", "title").agg(F.sum("n").alias("n")),
        "n",
        k,
        group=["genre"],
    )


def genre_popularity(movie_counts: DataFrame) -> DataFrame:
    """Return ``genre``, ``n`` and ``rank``. A rating counts once per genre token, or under null if there are none."""
    tokens = movie_counts.select(
        F.explode_outer(genre_tokens(F.col("genres"))).alias("genre"), "n"
    )
    counts = tokens.groupBy("genre").agg(F.sum("n").alias("n"))
    # Counts summing to N have fewer than sqrt(2N) distinct values, so these are safe to sort and broadcast.
    count_frequencies = counts.groupBy("n").count()
    ranks = count_frequencies.selectExpr(
        "n", "int(sum(count) OVER (ORDER BY n DESC) - count + 1) AS rank"
    )
    return counts.join(F.broadcast(ranks), "n").select("genre", "n", "rank")


def find_frequent_titles(
    movie_counts: DataFrame, n_total: int, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return ``title``, ``n_estimate`` and ``n_total`` for titles with at least ``min_share`` of all ratings.

    ``n_estimate`` is the exact count. A sketch over titles would require joining every rating to its title first,
    which is more expensive than counting by movie.
    """
    frequent_titles = count_by_title(movie_counts).filter(
        f"n >= {min_share!r} * {n_total}"
    )
    return frequent_titles.selectExpr(
        "title", "n AS n_estimate", f"{n_total}L AS n_total"
    )
