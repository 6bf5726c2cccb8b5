"""Synthetic edge-case rows to append to the sample tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BIGGEST, SMALLEST = 2**63 - 1, -(2**63)
# ID of a user and a movie whose only historical rating is invalid.
NEVER_VALID_ID = 999_999
MARCH_START_TS = 1_709_251_200
HOUR, DAY = 3_600, 86_400


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


MOVIES = [
    (BIGGEST, "Vorn (1995)", "Saga|Saga||saga"),
    (SMALLEST, "Vorn (1995)", "|"),
    (-7, "Vorn (1995) ", ""),
    (0, "12", None),
    (1, None, "Farce|Saga"),
    (2, "", "Saga|Farce"),
    (3, "Vorn 2149", " Saga"),
    (4, "\U0001f3ac (-12 )", "\U0001f3ac|ﬁ"),
    (5, "Vorn (1995)\n", "Quest"),
    (6, "Vorn (١٩٩٥)", "Quest"),
    (7, "F\u00e9erie (2001)", "Quest"),
    (8, "FE\u0301ERIE  (2001)", "|".join(f"label {i}" for i in range(70))),
]

EDGE_CASE_USER_IDS = (BIGGEST, SMALLEST, -7, 0, 1)
EDGE_CASE_TIMESTAMPS = (
    None,
    -1,
    0,
    BIGGEST,
    SMALLEST,
    253_402_300_799,
    253_402_300_800,
    -62_135_596_801,
    -(10**10),
    946_684_800,
    1,
)
EDGE_CASE_RATINGS = (
    0.5,
    5.0,
    0.625,
    0.63,
    4.999,
    3.0,
    1.5,
    4.0,
    nan,
    inf,
    -inf,
    None,
    0.4999,
)

RATINGS = [
    *(
        (
            user_id,
            movie[0],
            EDGE_CASE_RATINGS[(3 * u + m) % len(EDGE_CASE_RATINGS)],
            EDGE_CASE_TIMESTAMPS[(u + 2 * m) % len(EDGE_CASE_TIMESTAMPS)],
        )
        for u, user_id in enumerate(EDGE_CASE_USER_IDS)
        for m, movie in enumerate(MOVIES)
    ),
    *[(0, 417, 2.0, 1_500_000_000)] * 300,
    (NEVER_VALID_ID, NEVER_VALID_ID, nan, 1_500_000_000),
]

HOLDOUT = [
    *(
        (user_id, movie[0], 4.5, ts)
        for user_id in EDGE_CASE_USER_IDS[:3]
        for movie, ts in zip(MOVIES, EDGE_CASE_TIMESTAMPS)
    ),
    *[(0, 417, 4.0, None)] * 3,
    (NEVER_VALID_ID, NEVER_VALID_ID, 3.0, 5),
    (NEVER_VALID_ID, 417, nan, 5),
    (0, NEVER_VALID_ID, None, None),
]

# Rows of (event_id, user_id, item_id, rating, ts, received_at), in arrival order.
EVENTS = [
    (10**12 + 1, 0, 1, 4.0, MARCH_START_TS, epoch_to_datetime(MARCH_START_TS)),
    (10**12 + 2, 0, 1, 2.0, MARCH_START_TS, epoch_to_datetime(MARCH_START_TS + 1)),
    (10**12 + 3, 0, 2, None, MARCH_START_TS, epoch_to_datetime(MARCH_START_TS + 2)),
    (10**12 + 4, 0, 2, 5.0, MARCH_START_TS - 1, epoch_to_datetime(MARCH_START_TS + 3)),
    (
        10**12 + 5,
        1,
        3,
        3.0,
        MARCH_START_TS + 4,
        epoch_to_datetime(MARCH_START_TS + 3.5),
    ),
    (10**12 + 6, 1, 4, nan, MARCH_START_TS, epoch_to_datetime(MARCH_START_TS + 5)),
    (
        10**12 + 7,
        BIGGEST,
        SMALLEST,
        1.0,
        BIGGEST,
        epoch_to_datetime(MARCH_START_TS + 6),
    ),
    (
        10**12 + 8,
        SMALLEST,
        BIGGEST,
        1.0,
        SMALLEST,
        epoch_to_datetime(MARCH_START_TS + 7),
    ),
    (10**12 + 9, 1, 5, 1.5, None, epoch_to_datetime(MARCH_START_TS + 8)),
    (
        10**12 + 10,
        -7,
        BIGGEST,
        3.5,
        MARCH_START_TS,
        epoch_to_datetime(MARCH_START_TS + 48 * HOUR),
    ),
    (
        10**12 + 11,
        -7,
        -7,
        3.5,
        MARCH_START_TS,
        epoch_to_datetime(MARCH_START_TS + 48 * HOUR + 0.001),
    ),
    (
        BIGGEST,
        0,
        417,
        None,
        1_500_000_000,
        epoch_to_datetime(MARCH_START_TS + 30 * DAY),
    ),
    (10**12 + 1, 0, 1, 4.0, MARCH_START_TS, epoch_to_datetime(MARCH_START_TS)),
]

CHANGES = [
    (10**12 + 1, 1, None, None, True, epoch_to_datetime(MARCH_START_TS)),
    (10**12 + 2, 1, "Back (2001)", None, False, epoch_to_datetime(MARCH_START_TS)),
    (10**12 + 3, 2, None, None, True, epoch_to_datetime(MARCH_START_TS)),
    (
        BIGGEST,
        2,
        "Too late (2001)",
        "Saga",
        False,
        epoch_to_datetime(MARCH_START_TS - 1),
    ),
    (SMALLEST, 99, None, None, True, epoch_to_datetime(MARCH_START_TS)),
    (10**12 + 3, 2, None, None, True, epoch_to_datetime(MARCH_START_TS)),
]

REQUESTS = [
    (-1, 0, 1, MARCH_START_TS, "2024-02-30 10:00:00"),
    (-2, 0, 1, MARCH_START_TS - DAY, "2024-02-29T10:00:00-18:00"),
    (-3, 0, 1, MARCH_START_TS - DAY - 1, "2024-02-29T10:00:00+18:01"),
    (-4, 0, 1, MARCH_START_TS + 1, "2024-02-29 10:00:00Z"),
    (-5, None, 1, MARCH_START_TS, "0000-01-01 00:00:00"),
    (-6, 0, 1, None, "15821010235959"),
    (-7, BIGGEST, SMALLEST, BIGGEST, "2024/02/29 24:00:00"),
    (-8, SMALLEST, 99, SMALLEST, "2024-02-29 10:00:60"),
    (-9, 0, 1, MARCH_START_TS, "2024-02-29 10:00:00\n"),
]

ADDED_ROWS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "tuning_ratings": HOLDOUT,
    "validation_ratings": HOLDOUT,
    "rating_feed": EVENTS,
    "movie_changes": CHANGES,
    "score_requests": REQUESTS,
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name, rows in ADDED_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
