"""Synthetic test tables with long-tailed movie popularity and no skew on the user key."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

N_USERS, N_MOVIES = 3000, 4000
START = 1_500_000_000
YEAR = 31_536_000
DAY = 86_400


def write_long_tail_tables(output_dir: Path) -> None:
    """Write the tables as Parquet, including duplicate rows, null ratings and timestamps, and unknown movie IDs."""
    rng = np.random.default_rng(0)

    def with_nulls(values) -> pa.Array:
        return pa.array(values, mask=rng.random(len(values)) < 0.02)

    def generate_ratings(n: int) -> pa.Table:
        columns = {
            "user_id": rng.integers(N_USERS, size=n) * 1_000_000_007,
            "item_id": (N_MOVIES ** rng.random(n)).astype(np.int64) * 998_244_353,
            "rating": with_nulls(rng.integers(11, size=n) / 2),
            "ts": with_nulls(START + rng.integers(4 * YEAR, size=n)),
        }
        return pa.table(columns).take([*range(n), *range(0, n, 20)])

    def generate_timestamps(n: int) -> pa.Array:
        return pa.array(
            (START + 4 * YEAR + np.arange(n) * 20 * DAY // n) * 1_000_000,
            pa.timestamp("us"),
        )

    def add_id_column(table: pa.Table, name: str) -> pa.Table:
        return table.add_column(0, name, [np.arange(len(table))])

    movie_indices = np.flatnonzero(np.arange(N_MOVIES) % 13)
    movies = {
        "item_id": movie_indices * 998_244_353,
        "title": with_nulls([f"Film {i} ({1990 + i % 4})" for i in movie_indices]),
        "genres": with_nulls([f"Saga|Kind {i % 90}" for i in movie_indices]),
    }
    movies = pa.table(movies)
    feed = add_id_column(generate_ratings(3000), "event_id")
    requests = generate_ratings(1000).drop_columns("rating")
    changes = add_id_column(movies[5:45], "change_id").append_column(
        "is_removal", [np.arange(40) % 2 == 0]
    )
    tables = {
        "ratings": generate_ratings(12_000),
        "tuning_ratings": generate_ratings(3000),
        "validation_ratings": generate_ratings(3000),
        "movies": movies,
        "rating_feed": feed.append_column(
            "received_at", generate_timestamps(len(feed))
        ),
        "movie_changes": changes.append_column("changed_at", generate_timestamps(40)),
        "score_requests": add_id_column(requests, "request_id").append_column(
            "client_time", [[""] * len(requests)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
