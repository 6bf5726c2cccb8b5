"""Reports on movies, genres and users derived from fitted effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalog import genre_labels
from halfstar.functions.metrics import round_score
from halfstar.functions.sql_text import sql_double
from halfstar.functions.stars import is_in_rating_range
from halfstar.operators.effects import DEFAULT_LAM, ITEM, EffectModel, Term
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import TOP_K, top_k_with_ties
from halfstar.operators.reports import union_with_label


def rank_best_and_worst_movies(
    model: EffectModel, catalog: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top and bottom ``k`` movies by global mean plus movie effect, including ties."""
    effect, mu = model[ITEM], sql_double(model.mu)
    movies_df = effect.table.selectExpr(
        "item_id",
        f"{ITEM.count_column} AS n",
        f"{mu} + {effect.sum_sql} / {ITEM.count_column} AS mean_rating",
        f"{mu} + {effect.sql} AS shrunk_mean",
        "explode(array('best', 'worst')) AS side",
    )
    sort_key = F.expr("IF(side = 'best', 1, -1)") * round_score(F.col("shrunk_mean"))
    ranked_df = top_k_with_ties(
        movies_df.withColumn("merit", sort_key), "merit", k, group=["side"]
    )
    with_titles_df = ranked_df.join(catalog, "item_id", "left")
    return with_titles_df.select(
        "side", "item_id", "title", "n", "mean_rating", "shrunk_mean", "rank"
    )


def compute_single_genre_effects(
    model: EffectModel, ratings: DataFrame, catalog: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute each ``genre``'s regularized mean residual against mu (``raw_effect``) and the model (``effect``)."""
    movie_totals_df = (
        model.attach(ratings.filter(is_in_rating_range()), catalog)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(model.first(0).residual).alias("raw"),
            F.sum(model.residual).alias("rest"),
        )
    )
    exploded_df = movie_totals_df.join(catalog, "item_id").withColumn(
        "genre", F.explode(genre_labels(F.col("genres")))
    )
    return exploded_df.groupBy("genre").agg(
        F.sum("n").alias("n"),
        F.expr(f"sum(raw) / (sum(n) + {sql_double(lam)}) AS raw_effect"),
        F.expr(f"sum(rest) / (sum(n) + {sql_double(lam)}) AS effect"),
    )


def compute_genre_affinity(
    model: EffectModel, ratings: DataFrame, catalog: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute the regularized mean of the model's residuals per user and ``genre``."""
    ratings = ratings.filter(is_in_rating_range())
    residuals_df = model.attach(ratings, catalog).select(
        "user_id", "item_id", model.residual.alias("residual")
    )
    labels_df = catalog.select("item_id", genre_labels(F.col("genres")).alias("labels"))
    return (
        lookup(residuals_df, labels_df, "item_id", keys_from=ratings)
        .withColumn("genre", F.explode("labels"))
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"sum(residual) / (count(*) + {sql_double(lam)}) AS affinity"),
        )
    )


def compare_effects(old_model: EffectModel, new_model: EffectModel) -> DataFrame:
    """Return the old and new count and effect for every ``term`` and ``key_id`` in the new model."""

    def compare_term(term: Term) -> DataFrame:
        new_df = new_model[term].by_key().toDF("key_id", "n_new", "effect_new")
        old_df = old_model[term].by_key().toDF("key_id", "n_old", "effect_old")
        joined_df = new_df.join(old_df, "key_id", "left")
        return joined_df.selectExpr(
            "key_id", "coalesce(n_old, 0) AS n_old", "n_new", "effect_old", "effect_new"
        )

    return union_with_label(
        {term.name: compare_term(term) for term in new_model.terms}, "term"
    )


def list_effects(model: EffectModel) -> DataFrame:
    """Return all effects in one table with columns ``term``, ``key_value`` (as a string), ``n`` and ``effect``."""
    tables = {
        term.name: model[term]
        .by_key()
        .selectExpr(f"string({term.key}) AS key_value", "n", "effect")
        for term in model.terms
    }
    return union_with_label(tables, "term")
