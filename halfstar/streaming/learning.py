"""Streaming jobs that update model effects incrementally by adding new ratings to each effect's sum and count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.dates import timestamp_to_utc_date
from halfstar.functions.sql_text import sql_double
from halfstar.functions.stars import MAX_RATING, MIN_RATING, clamp, is_in_rating_range
from halfstar.operators.effects import (
    ALL_TERMS,
    DEFAULT_LAM,
    USER,
    Effect,
    EffectModel,
    Term,
)
from halfstar.operators.joins import fits_broadcast, lookup
from halfstar.operators.ranking import greatest_per_key
from halfstar.operators.saved_models import load_model
from halfstar.plans.serving import get_or_publish_model
from halfstar.sources.filesystem import escape_glob
from halfstar.sources.scratch import materialize
from halfstar.sources.store import VERSION_PATTERN, Store, Table
from halfstar.sources.tables import MAX_FILE_AGE, RATING_COLUMNS, read_valid_ratings
from halfstar.streaming.feed import (
    deduplicate_events,
    stream_feed,
    stream_valid_events,
    with_model_keys,
)
from halfstar.streaming.runner import StreamRunner, append_updates, read_latest

# Each row of the ``lessons`` state table holds the residual totals for one key value of one term.
# The ``morning_*`` columns are the totals at the start of its latest ``day``.
LESSON_KEY = ("term", "key")
LESSON_TOTALS = ("n", "total", "day", "morning_n", "morning_total")


def stream_item_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the global mean and regularized movie effects over the historical ratings and the live feed.

    Use :func:`read_item_effects` to read them at any time.
    """
    runner = StreamRunner(spark, "item_effects", output_dir, every)

    def aggregate_by_item(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy("item_id").agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )

    if not runner.store.table("history_totals").newest():
        runner.store.write(
            "history_totals", aggregate_by_item(read_valid_ratings(spark, data_dir))
        )
    write_batch = partial(append_updates, runner.store.table("feed_totals"))
    runner.run(
        aggregate_by_item(stream_valid_events(spark, data_dir)), write_batch, "update"
    )
    return read_item_effects(runner.store)


def read_item_effects(store: Store, lam: float = DEFAULT_LAM) -> DataFrame:
    """Return ``item_id``, ``n``, ``mu`` and ``effect`` as of the last completed batch.

    Every rating changes the global mean and therefore all effects, so totals are stored and effects computed on read.
    """
    combined = store.read("history_totals").unionByName(
        read_latest(store.table("feed_totals"), ["item_id"])
    )
    totals = combined.groupBy("item_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    mu = sql_double(totals.selectExpr("sum(total) / sum(n)").first()[0])
    return totals.selectExpr(
        "item_id",
        "n",
        f"{mu} AS mu",
        f"(total - n * {mu}) / (n + {sql_double(lam)}) AS effect",
    )


def stream_online_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each valid event, append the result to ``predictions``, and update the model for subsequent days.

    The initial model is the five-effect model fitted on historical ratings. Each event is scored with the effects as of
    the start of the UTC day it was received, which keeps the error out-of-sample, and its residuals are then added to
    the effect totals. As long as the feed arrives in order, results are independent of file and batch boundaries. A
    late event is scored and trained on as if it arrived on the latest day seen for its keys. Use
    :func:`read_online_model` to read the model.

    Updating keyed state directly would route all of a month's events through one task. Instead, the stream only looks
    up the totals for a batch's keys in the state store, the batch is joined to them, and the updated totals are fed
    back into the state store through the ``lessons`` table.
    """
    runner = StreamRunner(spark, "online_model", output_dir, every)
    initial_model = _with_default_mean(
        get_or_publish_model(runner.store, data_dir, ALL_TERMS)
    )
    predictions, state_table = map(runner.store.table, ("predictions", "lessons"))
    if not state_table.newest():
        append_updates(
            state_table,
            reduce(DataFrame.union, map(_build_initial_state, initial_model.effects)),
            0,
        )

    valid_events = with_model_keys(
        stream_feed(spark, data_dir).filter(is_in_rating_range()), data_dir
    )
    valid_events = valid_events.withColumn(
        "day", timestamp_to_utc_date(F.col("received_at"))
    ).drop("received_at")
    state_stream = _lookup_effect_state(valid_events, initial_model.terms, state_table)

    def score_and_update(batch_df: DataFrame, batch_no: int) -> None:
        events = batch_df.filter("term IS NULL").select(*valid_events.columns)
        state_df = batch_df.select(*state_stream.columns)
        n_events, last_loaded_version = batch_df.selectExpr(
            "count_if(term IS NULL)", "coalesce(max(batch_no), 0)"
        ).first()
        if not n_events and batch_no:
            # Commit without writing data files, since even an empty file would trigger another batch.
            for table, version in (
                (predictions, batch_no),
                (state_table, batch_no + 1),
            ):
                table.begin(version).commit(schema=table.version(0).manifest["schema"])
            return
        # A run that processes a backlog only sees files that existed at startup, so read newer state versions directly.
        state_df = reduce(
            DataFrame.unionByName,
            map(state_table.read, range(max(last_loaded_version, 1), batch_no + 1)),
            state_df,
        )
        scored = events.withColumn("prediction", initial_model.mean)
        state_updates = []
        for effect in initial_model.effects:
            join_keys = [effect.term.key, "day"]
            daily_totals = materialize(
                _compute_daily_running_totals(
                    scored, _get_latest_effect_totals(state_df, effect), effect
                ),
                "days",
            )
            daily_effects = daily_totals.select(
                *join_keys,
                F.try_divide("morning_total", F.col("morning_n") + effect.lam).alias(
                    "effect"
                ),
            )
            scored = lookup(
                scored, daily_effects, join_keys, match_null=True, keys_from=events
            )
            scored = scored.withColumn(
                "prediction", F.expr("prediction + coalesce(effect, 0)")
            ).drop("effect")
            if effect.term.key == USER.key and not fits_broadcast(daily_effects):
                # Materialize so that later terms don't repeat the shuffles by movie and by user.
                scored = materialize(scored, "scored-events")
            latest_totals = greatest_per_key(
                daily_totals.withColumn("day", F.col("counted_on")),
                join_keys[:1],
                ["day"],
            )
            state_updates.append(_to_state_rows(latest_totals, effect.term))
        predictions_df = scored.select(
            "event_id",
            *RATING_COLUMNS,
            "day",
            clamp(F.col("prediction")).alias("prediction"),
        )
        write_state = partial(
            append_updates,
            state_table,
            reduce(DataFrame.union, state_updates),
            batch_no + 1,
        )
        run_concurrently(
            spark, [partial(predictions.write, predictions_df, batch_no), write_state]
        )

    runner.run(
        deduplicate_events(valid_events).unionByName(
            state_stream, allowMissingColumns=True
        ),
        score_and_update,
        "update",
    )
    return predictions.read_all()


def read_online_model(store: Store) -> EffectModel:
    """Return the initial model with all online updates applied, including the current day's."""
    state_df = store.table("lessons").read_all()

    def update_effect(effect: Effect) -> Effect:
        totals = _get_latest_effect_totals(state_df, effect).select(
            effect.term.key, "n", "total"
        )
        return replace(effect, table=totals.toDF(*effect.totals().columns))

    initial_model = _with_default_mean(load_model(store))
    return replace(
        initial_model, effects=tuple(map(update_effect, initial_model.effects))
    )


def _lookup_effect_state(
    events: DataFrame, terms: Sequence[Term], state_table: Table
) -> DataFrame:
    """Return a stream that keeps the latest totals per key in state and emits them for the keys in each batch's events."""
    reader = events.sparkSession.readStream.schema(state_table.read(0).schema).option(
        "maxFileAge", MAX_FILE_AGE
    )
    state_updates = reader.parquet(
        f"{escape_glob(state_table.location.path)}/{VERSION_PATTERN}"
    )
    lookup_keys = events.select(
        F.inline(F.array(*(F.struct(*_build_state_key(term)) for term in terms)))
    )
    return greatest_per_key(
        state_updates.unionByName(lookup_keys, allowMissingColumns=True),
        LESSON_KEY,
        ["batch_no"],
    )


def _compute_daily_running_totals(
    scored: DataFrame, prior_totals: DataFrame, effect: Effect
) -> DataFrame:
    """For each key value and ``day`` in a batch, compute the totals at the start and end of its ``counted_on`` day."""
    key = effect.term.key
    residual_aggs = (
        F.count("*").alias("new_n"),
        F.expr("sum(rating - prediction) AS new_total"),
    )
    # Wrap the key in a struct so that nulls match. Unlike a null-safe join, a plain join saves the window a shuffle.
    increments = (
        scored.groupBy(key, "day")
        .agg(*residual_aggs)
        .withColumn("boxed_key", F.struct(key))
    )
    prior_totals = (
        prior_totals.withColumnRenamed("day", "known_day")
        .withColumn("boxed_key", F.struct(key))
        .drop(key)
    )
    daily_df = increments.join(prior_totals, "boxed_key", "left").withColumn(
        "counted_on", F.greatest("day", "known_day")
    )
    running_window = Window.partitionBy("boxed_key").orderBy(F.unix_date("counted_on"))
    prior_days_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
    totals = {}
    for name in ("n", "total"):
        start_of_day = F.expr(f"IF(counted_on = known_day, morning_{name}, {name})")
        totals[f"morning_{name}"] = F.zeroifnull(start_of_day) + F.zeroifnull(
            F.sum(f"new_{name}").over(prior_days_window)
        )
        totals[name] = F.zeroifnull(name) + F.sum(f"new_{name}").over(running_window)
    return daily_df.withColumns(totals).select(key, "counted_on", *LESSON_TOTALS)


def _build_initial_state(effect: Effect) -> DataFrame:
    totals = effect.totals().toDF(effect.term.key, "n", "total")
    initial_totals = totals.selectExpr(
        "*", "date(NULL) AS day", "n AS morning_n", "total AS morning_total"
    )
    return _to_state_rows(initial_totals, effect.term)


def _to_state_rows(totals: DataFrame, term: Term) -> DataFrame:
    return totals.select(*_build_state_key(term), *LESSON_TOTALS)


def _build_state_key(term: Term) -> list[Column]:
    return [F.lit(term.name).alias("term"), F.col(term.key).cast("string").alias("key")]


def _get_latest_effect_totals(state_df: DataFrame, effect: Effect) -> DataFrame:
    """Return the latest totals for each key value of an effect, restoring the key column's original name and type."""
    key = effect.term.key
    term_state = state_df.filter(
        (F.col("term") == effect.term.name) & F.isnotnull("batch_no")
    )
    latest_totals = greatest_per_key(term_state, LESSON_KEY, ["batch_no"])
    return latest_totals.select(
        F.col("key").cast(effect.table.schema[key].dataType).alias(key), *LESSON_TOTALS
    )


def _with_default_mean(model: EffectModel) -> EffectModel:
    """Default the global mean to the midpoint of the rating scale when there are no historical ratings."""
    return (
        replace(model, mu=(MIN_RATING + MAX_RATING) / 2) if model.mu is None else model
    )
