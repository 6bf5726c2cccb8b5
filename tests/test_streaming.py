"""Streams get their input in several deliveries, and are stopped between writing a batch and recording it."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from halfstar.operators.effects import ITEM
from halfstar.sources import tables
from halfstar.sources.store import Store
from halfstar.sources.tables import SCHEMAS
from halfstar.streaming import ingest, learning, popularity, results_sql, scoring
from halfstar.streaming.feed import deduplicate_events, stream_feed
from halfstar.streaming.next_event import select_earliest_matches, next_events
from halfstar.streaming.runner import StreamRunner
from tests import brute_force
from tests.odd_tables import MARCH_START_TS, epoch_to_datetime
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    run_checks_concurrently,
    fetch,
    settings,
)

EXPECTED_SQL_BY_JOB = {
    scoring.stream_request_outcomes: results_sql.REQUEST_OUTCOMES,
    scoring.stream_score_requests: results_sql.REQUEST_SCORES,
    scoring.stream_rmse_monitor: results_sql.DAILY_ERRORS,
    ingest.stream_enrich_feed: results_sql.ENRICHED_FEED,
    ingest.stream_current_ratings: results_sql.CURRENT_RATINGS,
    popularity.stream_top_titles: results_sql.TOP_TITLES,
    popularity.stream_trending_movies: results_sql.TRENDING_MOVIES,
    popularity.stream_genre_daily_counts: results_sql.GENRE_DAILY_COUNTS,
    learning.stream_item_effects: results_sql.ITEM_EFFECTS,
}


def remove_batch_commit(output_dir, batch_no):
    """Leave the checkpoint as if the stream had died just after writing the batch's tables."""
    [commits] = Path(output_dir).glob("checkpoint/*/commits")
    for name in (str(batch_no), f".{batch_no}.crc"):
        (commits / name).unlink()


def write_input_third(source_dir, data_dir, name, third):
    rows = pq.read_table(Path(source_dir, f"{name}.parquet"))
    size = -(-len(rows) // 3)
    (data_dir / f"{name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        rows.slice(third * size, size),
        data_dir / f"{name}.parquet" / f"{third}.parquet",
    )


@pytest.fixture(scope="module")
def workspace(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, workspace):
    def check(job):
        data_dir = workspace / job.__name__
        data_dir.mkdir()
        output_dir = str(data_dir / "out")
        for name in ("ratings", "movies"):
            shutil.copy(Path(odd_dir, f"{name}.parquet"), data_dir)
        # The middle of the feed is uploaded weeks late. Requests come in reverse, so that some precede their ratings.
        for delivery, third in enumerate((0, 2, 1)):
            write_input_third(odd_dir, data_dir, "rating_feed", third)
            write_input_third(odd_dir, data_dir, "score_requests", 2 - delivery)
            if delivery == 2:
                remove_batch_commit(output_dir, 1)
                feed_dir = data_dir / "rating_feed.parquet"
                shutil.copy(feed_dir / "0.parquet", feed_dir / "redelivered.parquet")
            result = job(spark, str(data_dir), output_dir)
        assert_matches_sql(result, EXPECTED_SQL_BY_JOB[job], odd_dir)
        if job is popularity.stream_genre_daily_counts:
            late = Store(spark, output_dir).table("late_events").read_all()
            assert_same_rows(late, fetch(odd_dir, results_sql.LATE_EVENTS))

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_stream_ends_with_the_batch_result(outcomes, job):
    outcomes[job].result()


def test_streams_join_tables_that_are_too_large_to_broadcast(spark, odd_dir):
    jobs = (popularity.stream_top_titles, scoring.stream_rmse_monitor)
    with settings(spark, NO_BROADCAST_CONF), ThreadPoolExecutor() as pool:
        for job, result in zip(jobs, pool.map(lambda job: job(spark, odd_dir), jobs)):
            assert_matches_sql(result, EXPECTED_SQL_BY_JOB[job], odd_dir)


def test_late_rows_revise_answers_after_a_flood_of_one_user_and_movie(
    spark, table, tmp_path
):
    def deliver(events, requests):
        feed = [
            (event_id, user, 7, rating, ts, epoch_to_datetime(ts))
            for event_id, user, rating, ts in events
        ]
        for name, rows in (
            ("rating_feed", feed),
            ("score_requests", [(n, 1, 7, ts, None) for n, ts in requests]),
        ):
            table(rows, SCHEMAS[name]).write.mode("append").parquet(
                str(tmp_path / f"{name}.parquet")
            )
        jobs = (ingest.stream_current_ratings, scoring.stream_request_outcomes)
        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(
                    lambda job: job(
                        spark, str(tmp_path), str(tmp_path / job.__name__)
                    ).collect(),
                    jobs,
                )
            )

    # The requests lie just before the start of a span of the state, and the ids are too large for a double.
    flood = [(2**62 + n, 1, 2.0, 10) for n in range(5, 30_005)]
    totals, outcomes = deliver([*flood, (1, 2, 5.0, 0)], [(1, -1), (2, 11)])
    assert totals == [(7, 2, 3.5)]
    assert_same_rows(outcomes, [(1, 2**62 + 5, 2.0, 11), (2, None, None, None)])

    totals, outcomes = deliver(
        [(2**62 + 3, 1, 1.0, 10), (2, 2, None, 0)],
        [(3, 10 - 86_400), (4, 9 - 86_400), (5, -1)],
    )
    assert totals == [(7, 1, 2.0)]
    revised = [
        (1, 2**62 + 3, 1.0, 11),
        (3, 2**62 + 3, 1.0, 86_400),
        (5, 2**62 + 3, 1.0, 11),
    ]
    assert_same_rows(outcomes, [*revised, (2, None, None, None), (4, None, None, None)])


def test_next_event_matches_a_search_through_all_events(spark, table, tmp_path):
    moments = [
        (user, 7, ts)
        for user in (1, 2, None)
        for ts in (*range(-25, 90, 3), 5, None, 2**63 - 1)
    ]
    events = [
        (user, 7, ts, 100 + ts, 3.0)
        for user in (1, None)
        for ts in (-11, -10, 5, 9, 33, 87)
    ]

    def stream(name, rows, more=""):
        schema = f"user_id bigint, item_id bigint, ts bigint{more}"
        table(rows, schema).write.parquet(str(tmp_path / name))
        return spark.readStream.schema(schema).parquet(str(tmp_path / name))

    asked = stream("moments", moments)
    offered = stream("events", events, ", event_id bigint, rating double")
    runner = StreamRunner(spark, "next_events", None, None)
    runner.run(
        next_events(asked, offered, max_wait=10),
        runner.store.table("found").write,
        "update",
    )
    expected = []
    for user, item, ts in {moment for moment in moments if None not in moment}:
        later = [
            (*about, at - ts)
            for other, _, at, *about in events
            if other == user and 0 <= at - ts <= 10
        ]
        expected += [(user, item, ts, *first) for first in later[:1]]
    assert_same_rows(runner.store.read("found"), expected)


def test_ties_and_late_rows_on_both_sides_give_the_answers_of_a_full_search(
    spark, table, tmp_path
):
    generator = random.Random(0)
    moment = "user_id bigint, item_id bigint, ts bigint"
    moments = [
        (generator.randrange(3), 7, generator.randrange(-150, 150)) for _ in range(600)
    ]
    ids = generator.sample(range(10_000), 240)
    events = [
        (generator.randrange(3), 7, 7 * generator.randrange(-20, 20), event, event / 8)
        for event in ids
    ]
    # One user asks and rates in every second, which fills the spans to their bound.
    moments += [(9, 7, ts) for ts in range(70)]
    events += [
        (9, 7, ts, 20_000 - 2 * ts - copy, 1.0 + copy)
        for ts in range(70)
        for copy in range(2)
    ]
    inputs = {
        "moments": (moments, moment),
        "events": (events, f"{moment}, event_id bigint, rating double"),
    }
    for delivery in range(3):
        for name, (rows, schema) in inputs.items():
            table(rows[delivery::3], schema).write.mode("append").parquet(
                str(tmp_path / name)
            )
        streams = [
            spark.readStream.schema(ddl).parquet(str(tmp_path / name))
            for name, (_, ddl) in inputs.items()
        ]
        runner = StreamRunner(spark, "next_events", str(tmp_path / "out"), None)
        runner.run(
            next_events(*streams, max_wait=10),
            runner.store.table("found").write,
            "update",
        )

    expected = []
    for user, item, ts in set(moments):
        later = sorted(
            (at - ts, *about)
            for other, _, at, *about in events
            if other == user and 0 <= at - ts <= 10
        )
        expected += [(user, item, ts, *about, wait) for wait, *about in later[:1]]
    found = select_earliest_matches(runner.store.table("found").read_all()).collect()
    assert_same_rows([row for row in found if row[:3] in moments], expected)


def test_a_flood_of_one_event_is_thinned_out_before_the_shuffle(spark, table, tmp_path):
    events = [(1, 1, 7, 3.0, None, epoch_to_datetime(0))] * 50_000 + [
        (2**62 + n, 1, 7, None, n, epoch_to_datetime(n)) for n in range(10)
    ]
    table(events, SCHEMAS["rating_feed"]).write.parquet(
        str(tmp_path / "rating_feed.parquet")
    )
    writer = deduplicate_events(stream_feed(spark, str(tmp_path))).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    step = query._jsq.streamingQuery().lastExecution().executedPlan()
    while step.nodeName() != "Exchange":
        step = step.children().head()
    assert step.metrics().apply("shuffleRecordsWritten").value() < 20
    kept = spark.read.parquet(str(tmp_path / "out")).drop("received_at")
    assert_same_rows(kept, {event[:5] for event in events})


def test_windows_reach_back_before_1970(spark, table, tmp_path):
    events = table(
        [
            (1, 1, 7, 3.0, -5, epoch_to_datetime(-1)),
            (2, 2, 7, 3.0, 0, epoch_to_datetime(0)),
        ],
        SCHEMAS["rating_feed"],
    )
    events.write.parquet(str(tmp_path / "rating_feed.parquet"))
    expected = [
        (date(1969, 12, 25) + timedelta(day), 1, 7, 1 if day in (0, 7) else 2)
        for day in range(8)
    ]
    assert_same_rows(popularity.stream_trending_movies(spark, str(tmp_path)), expected)


def test_each_text_file_is_loaded_once(spark, tmp_path):
    folder = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    folder.mkdir()
    (folder / "a.dat").write_text("1::2::3.5::4\n1::2::3.5::4\n1::2::9::4\n")
    ingest.stream_ingest_ratings(spark, str(folder), output_dir)
    remove_batch_commit(output_dir, 0)
    (folder / "b.dat").write_text("5::6::1::7\n\n")

    loaded = ingest.stream_ingest_ratings(spark, str(folder), output_dir)
    assert_same_rows(
        loaded,
        [("a.dat", 1, 2, 3.5, 4), ("a.dat", 1, 2, 3.5, 4), ("b.dat", 5, 6, 1.0, 7)],
    )
    rejected = Store(spark, output_dir).table("rejected_lines").read_all()
    assert_same_rows(
        rejected, [("a.dat", "1::2::9::4", "off_scale"), ("b.dat", "", "bad_shape")]
    )


def test_a_stream_may_start_before_its_input_but_not_in_anothers_folder(
    spark, odd_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    assert ingest.stream_ingest_ratings(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).isEmpty()
    with pytest.raises(ValueError, match="ingest_ratings"):
        ingest.stream_enrich_feed(spark, odd_dir, str(tmp_path / "out"))


def test_a_running_stream_picks_up_files_until_it_is_stopped(spark, tmp_path):
    folder = tmp_path / "in"
    store = Store(spark, str(tmp_path / "out"))
    folder.mkdir()
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            ingest.stream_ingest_ratings,
            spark,
            str(folder),
            store.root.path,
            every="100 milliseconds",
        )
        deadline = time.monotonic() + 120
        for number in range(2):
            (folder / ".arriving").write_text(f"{number}::2::3::4\n")
            (folder / ".arriving").rename(folder / f"{number}.dat")
            while (
                not store.root.contains(f"checkpoint/*/commits/{number}")
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert_same_rows(job.result(), [("0.dat", 0, 2, 3.0, 4), ("1.dat", 1, 2, 3.0, 4)])


def test_online_model_predicts_from_earlier_days_only(spark, table, tmp_path):
    def append(name, rows):
        table(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
            str(tmp_path / f"{name}.parquet")
        )

    def run():
        return learning.stream_online_model(spark, str(tmp_path), str(tmp_path / "out"))

    # The history gives a mean of 3 and no effects. A new, unlisted movie then gets four stars three times in a day.
    append("movies", [(1, "One (1995)", "Saga")])
    append("ratings", [(1, 1, 3.0, MARCH_START_TS)] * 2)
    append(
        "rating_feed",
        [
            (event, 1, 9, 4.0, MARCH_START_TS, epoch_to_datetime(MARCH_START_TS))
            for event in (1, 2, 2)
        ],
    )
    run()
    remove_batch_commit(tmp_path / "out", 0)
    next_day = (5, 2, 9, 1.0, None, epoch_to_datetime(MARCH_START_TS + 86_400))
    append(
        "rating_feed",
        [
            (3, 1, 9, 4.0, MARCH_START_TS, epoch_to_datetime(MARCH_START_TS)),
            (4, 1, 9, None, MARCH_START_TS, epoch_to_datetime(MARCH_START_TS)),
            next_day,
        ],
    )

    # The movie, its null genres and its null year have each learned 3 / (3 + 4.75).
    assert_same_rows(
        run().select("event_id", "prediction"),
        [(1, 3.0), (2, 3.0), (3, 3.0), (5, 3 + 3 * 3 / 7.75)],
    )
    learned = learning.read_online_model(Store(spark, str(tmp_path / "out")))
    assert_same_rows(
        learned[ITEM].by_key(), [(1, 2, 0.0), (9, 4, (3 - 2) / (4 + 4.75))]
    )


def test_online_model_beats_the_fixed_one_however_the_feed_is_delivered(
    spark, data_root, tmp_path
):
    source = data_root / "sf0.01"
    feed = pq.read_table(source / "rating_feed.parquet")

    def predictions(n_deliveries):
        data_dir = tmp_path / str(n_deliveries)
        size = -(-len(feed) // n_deliveries)
        (data_dir / "rating_feed.parquet").mkdir(parents=True)
        for name in ("ratings", "movies"):
            shutil.copy(source / f"{name}.parquet", data_dir)
        for number in range(n_deliveries):
            pq.write_table(
                feed.slice(number * size, size),
                data_dir / "rating_feed.parquet" / f"{number}.parquet",
            )
            result = learning.stream_online_model(
                spark, str(data_dir), str(data_dir / "out")
            )
        return result.collect()

    with ThreadPoolExecutor() as pool:
        rows, in_three, in_ten = pool.map(predictions, (1, 3, 10))
    assert_same_rows(in_three, rows)
    assert_same_rows(in_ten, rows)
    fixed = dict(fetch(source, results_sql.PREDICTIONS_WITHOUT_LEARNING))
    assert sorted(row.event_id for row in rows) == sorted(fixed)
    assert brute_force.rmse(rows, lambda row: row.prediction) < brute_force.rmse(
        rows, lambda row: fixed[row.event_id]
    )


def test_online_model_learns_between_the_batches_of_one_backlog(
    spark, table, tmp_path, monkeypatch
):
    rows = {
        "movies": [[(9, "Nine (1995)", "Saga")]],
        "ratings": [[(1, 1, 3.0, MARCH_START_TS)]],
    }
    rows["rating_feed"] = [
        [(day, day + 2, 9, 4.0, None, epoch_to_datetime(MARCH_START_TS + day * 86_400))]
        for day in range(3)
    ]
    for name, files in rows.items():
        for file in files:
            table(file, SCHEMAS[name]).write.mode("append").parquet(
                str(tmp_path / f"{name}.parquet")
            )
    monkeypatch.setattr(tables, "MAX_BYTES_PER_BATCH", 1)
    result = learning.stream_online_model(spark, str(tmp_path), str(tmp_path / "out"))

    # The movie, its genres, its year and the null month are all new, and each event has a new user.
    totals, expected = [0.0] * 4, []
    for day in range(3):
        effects = [total / (day + 4.75) for total in totals]
        totals = [total + 1 - sum(effects[:term]) for term, total in enumerate(totals)]
        expected.append((day, 3 + sum(effects)))
    assert len(Store(spark, str(tmp_path / "out")).table("predictions").versions()) == 3
    assert_same_rows(result.select("event_id", "prediction"), expected)
