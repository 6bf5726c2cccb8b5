"""Grouping users by the mix of genres that they rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from halfstar.functions.catalog import genre_labels
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.joins import (
    choose_bucket_count,
    fits_broadcast,
    repartition_with_salting,
    lookup,
)
from halfstar.operators.ranking import top_n_with_position
from halfstar.operators.sampling import DEFAULT_SEED
from halfstar.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_in_buckets,
)
from halfstar.sources.tables import small_table

N_CLUSTERS = 8
MAX_ITERATIONS = 100


def count_genres(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id``, ``genre`` and the number ``n`` of the user's valid ratings in it; materialized.

    Many ratings are first dealt out by user, so that no task counts, or later collects, more than a bucket's worth.
    """
    labels = catalog.select("item_id", genre_labels(F.col("genres")).alias("labels"))
    ratings = ratings.filter(is_in_rating_range())
    rated = lookup(ratings, labels, "item_id").select("user_id", "labels")

    def count(rows: DataFrame) -> DataFrame:
        pairs = rows.select("user_id", F.explode("labels").alias("genre"))
        return pairs.groupBy("user_id", "genre").agg(F.count("*").alias("n"))

    if n_buckets := choose_bucket_count(ratings, "user_id"):
        counts = count(rated.repartition(n_buckets, "user_id"))
        return materialize_in_buckets(counts, "user_id", n_buckets, "genre-counts")
    gathered = (
        rated
        if fits_broadcast(ratings)
        else repartition_with_salting(rated, "user_id", keys_from=ratings)
    )
    return materialize(count(gathered), "genre-counts")


def cluster_users(
    genre_counts: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``user_id``, ``top_genre``, ``n_total`` and the k-means ``cluster`` of the user's shares per genre.

    Every genre has a dimension of its own, however many there are, and profiles are sparse vectors.
    """
    reach = genre_counts.groupBy("genre").agg(F.count("*").alias("n"))
    reach, measured = materialize_and_measure(reach, "genres", n_genres=F.count("*"))
    if not (n_genres := measured["n_genres"]):
        return small_table(
            reach.sparkSession,
            [],
            "user_id bigint, top_genre string, n_total bigint, cluster int",
        )

    dimensions = materialize(
        top_n_with_position(reach.select("genre"), ["genre"], n_genres), "dimensions"
    )
    users = (
        lookup(genre_counts, dimensions, "genre", counts=reach)
        .groupBy("user_id")
        .agg(
            F.expr("min(struct(-n AS shortfall, genre)).genre AS top_genre"),
            F.sum("n").alias("n_total"),
            F.expr(
                "sort_array(collect_list(struct(int(position) AS position, n))) AS cells"
            ),
        )
    )
    # SQL can't build a sparse vector, but it can write the struct that one is stored as.
    shares = "cells.position AS indices, transform(cells.n, n -> n / n_total) AS values"
    stored = users.withColumn(
        "features", F.expr(f"struct(0Y AS type, {n_genres} AS size, {shares})")
    ).drop("cells")
    with_vectors = StructType(
        [*stored.schema.fields[:-1], StructField("features", VectorUDT())]
    )
    profiles = materialize(stored, "profiles", schema=with_vectors)

    # The block solver fails if there are fewer different profiles than clusters.
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
        solver="row",
        predictionCol="cluster",
    )
    model = k_means.fit(profiles)
    return materialize(
        model.transform(profiles).select("user_id", "top_genre", "n_total", "cluster"),
        "clusters",
    )


def compute_cluster_centroids(
    genre_counts: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Per ``cluster`` and ``genre``: the cluster's ``n_users`` and their mean ``share`` of the genre."""
    one_row_per_cluster = clusters.groupBy("cluster").agg(F.count("*").alias("n_users"))
    members = lookup(genre_counts, clusters, "user_id")
    shares = members.groupBy("cluster", "genre").agg(
        F.expr("sum(n / n_total) AS total")
    )
    centres = shares.join(F.broadcast(one_row_per_cluster), "cluster")
    return centres.selectExpr("cluster", "n_users", "genre", "total / n_users AS share")
