"""Jobs that add feature columns to ratings and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.parsing import parse_timestamp
from halfstar.operators.catalog import enrich_with_catalog, add_rating_features
from halfstar.sources.tables import read_table


def enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ratings to the catalog to add title and genres, which are null for unmatched movies."""
    return enrich_with_catalog(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the timestamp, UTC month of year and movie release year to each rating."""
    return add_rating_features(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's ``client_time`` string into a timestamp, or null if it is invalid."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests_df.select(
        "request_id",
        "client_time",
        parse_timestamp(F.col("client_time")).alias("parsed"),
    )
