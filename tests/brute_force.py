"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np

KEYS = ("item_id", "user_id", "genres", "release_year", "rating_month")


def fit(
    rows: Sequence[Mapping],
    lam: float,
    keys: Sequence[str] = KEYS,
    mu: float | None = None,
    ignored: tuple = (),
) -> Callable[[Mapping], float | None]:
    """Fit the additive model and return a function that predicts the rating for a row.

    ``ignored`` is a ``(key, earlier_key)`` pair: the effect of ``earlier_key`` isn't subtracted when fitting ``key``.
    """
    mu = sum(row["rating"] for row in rows) / len(rows) if mu is None else mu
    effects: dict[str, dict] = {}
    for key in keys:
        residuals = defaultdict(list)
        for row in rows:
            explained = sum(
                table[row[earlier_key]]
                for earlier_key, table in effects.items()
                if (key, earlier_key) != ignored
            )
            residuals[row[key]].append(row["rating"] - mu - explained)
        effects[key] = {
            value: sum(group) / (len(group) + lam) for value, group in residuals.items()
        }

    def predict(row: Mapping) -> float | None:
        row_effects = [table.get(row[key]) for key, table in effects.items()]
        return None if None in row_effects else mu + sum(row_effects)

    return predict


def clamp(value: float | None) -> float | None:
    return None if value is None else min(5.0, max(0.5, value))


def rmse(
    rows: Sequence[Mapping], predict: Callable[[Mapping], float | None]
) -> float | None:
    predictions = [predict(row) for row in rows]
    if not rows or None in predictions:
        return None
    return math.sqrt(
        sum((p - row["rating"]) ** 2 for p, row in zip(predictions, rows)) / len(rows)
    )


def assign_strata(ratings: Sequence[float]) -> list[int]:
    boundaries = {
        quartile
        for quartile in np.quantile(ratings, [0.25, 0.5, 0.75])
        if quartile > min(ratings)
    }
    return [
        sum(1 for boundary in boundaries if boundary < rating) for rating in ratings
    ]


def is_valid(rating: float | None) -> bool:
    return rating is not None and 0.5 <= rating <= 5


def generate_random_ratings(
    n: int, n_users: int, n_items: int, seed: int = 0
) -> list[tuple]:
    """Generate skewed synthetic ratings in which user 0 and movie 0 each have about a third of the rows."""
    rng = random.Random(seed)

    def sample_skewed_id(n_ids: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(n_ids)

    timestamps = [rng.randrange(1_400_000_000, 1_600_000_000) for _ in range(n)]
    return [
        (
            sample_skewed_id(n_users),
            sample_skewed_id(n_items),
            rng.randint(1, 10) / 2,
            ts,
        )
        for ts in timestamps
    ]
