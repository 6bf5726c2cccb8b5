from datetime import datetime
from math import nan

import pytest
from pyspark.sql import functions as F

from halfstar.functions import catalog, dates, metrics, parsing, stars
from tests.support import assert_same_rows, settings

# Maps each function to its input type and (input, expected) pairs. The malformed strings are synthetic.
CASES = {
    parsing.parse_integer: (
        "string",
        [
            (" +007 ", 7),
            ("-9223372036854775808", -(2**63)),
            ("9223372036854775808", None),
            ("0" * 30 + "1", 1),
        ]
        + [
            (text, None)
            for text in (
                "",
                "abcd",
                "1.0",
                "1e3",
                "\t1",
                "1\n",
                "1 2",
                '"1"',
                "١",
                None,
            )
        ],
    ),
    parsing.parse_decimal: (
        "string",
        [(" 3.50 ", 3.5), ("-1", -1.0)]
        + [
            (text, None) for text in ("3.", ".5", "3,5", "NaN", "Infinity", "1e1", "3d")
        ],
    ),
    parsing.parse_timestamp: (
        "string",
        [
            ("19960802112406", datetime(1996, 8, 2, 11, 24, 6)),
            (" 1996/08/02 11:24:06 ", datetime(1996, 8, 2, 11, 24, 6)),
            ("1996-08-02T11:24:06Z", datetime(1996, 8, 2, 11, 24, 6)),
            ("1996-08-02T11:24:06-05:30", datetime(1996, 8, 2, 16, 54, 6)),
            ("1582-10-10 00:00:00", datetime(1582, 10, 10)),
        ]
        + [
            (text, None)
            for text in (
                "838985046",
                "1900-02-29 00:00:00",
                "1996-08/02 11:24:06",
                "1996-8-2 11:24:06",
            )
        ],
    ),
    catalog.release_year: (
        "string",
        [
            ("Vorn (1995)", 1995),
            ("Vorn (1995) ", None),
            ("Up", None),
            ("Vorn 2149", 214),
            ("12", 1),
            ("", None),
        ],
    ),
    dates.month_of_year: (
        "bigint",
        [
            (946_684_800, 1),
            (946_684_799, 12),
            (-1, 12),
            (dates.MIN_EPOCH_SECONDS, 1),
            (dates.MAX_EPOCH_SECONDS + 1, None),
        ],
    ),
    dates.epoch_day: (
        "bigint",
        [(-1, -1), (86_399, 0), (-(2**63), -(2**63) // 86_400), (None, None)],
    ),
    stars.clamp: (
        "double",
        [(-0.5117, 0.5), (3.2, 3.2), (6.02, 5.0), (None, None), (nan, nan)],
    ),
    stars.bin_number: ("double", [(0.5, 2), (0.625, 2), (0.63, 3), (5.0, 20)]),
    metrics.score_band: (
        "double",
        [
            (0.9, "5 points"),
            (0.8655, "10 points"),
            (0.865, "15 points"),
            (0.8649, "20 points"),
            (0.8648, "25 points"),
        ]
        + [(None, None)],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function(spark, table, function, ansi):
    input_type, pairs = CASES[function]
    input_df = table(
        [(index, value) for index, (value, _) in enumerate(pairs)],
        f"number int, value {input_type}",
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result_df = input_df.select("number", function(F.col("value")))
        assert_same_rows(
            result_df, [(index, expected) for index, (_, expected) in enumerate(pairs)]
        )


def test_genre_tokens_are_verbatim_and_labels_are_deduplicated(table):
    df = table([("A||A| a",)], "genres string")
    row = df.select(
        catalog.genre_tokens(df.genres), catalog.genre_labels(df.genres)
    ).first()
    assert tuple(row) == (["A", "", "A", " a"], ["A", " a"])


def test_null_prediction_propagates_only_to_strict_rmse(table):
    df = table([(1.0, 3.0), (1.0, None)], "rating double, p double")
    result_df = df.agg(
        metrics.strict_rmse(df.p), metrics.rmse(df.p), metrics.count_missing(df.p)
    )
    assert_same_rows(result_df, [(None, 2.0, 1)])
