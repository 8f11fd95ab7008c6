"""Test column expressions on hand-picked synthetic values."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tideledger.functions import identity, numbers, text, times


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a helper that applies a column function to each key of a mapping and returns the results by key."""

    def apply(function, cases):
        inputs = spark.range(1).select(F.explode(F.lit(list(cases))).alias("value"))
        return dict(
            zip(
                cases,
                inputs.select(function(F.col("value"))).toArrow()[0].to_pylist(),
                strict=True,
            )
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


CASES = {
    text.strip: {
        "\t a b \n": "a b",
        "\xa0a\u3000\x85": "a",
        "\u200ba": "\u200ba",
        "\x1fa": "\x1fa",
        None: None,
    },
    text.is_blank: {"": True, text.WHITESPACE: True, " a": False, None: None},
    text.last_word: {"a b\tc": "c", "a\xa0b": "a\xa0b", "": None},
    identity.contact_email: {
        "A@B.c\n": "a@b.c",
        "a@b..": "a@b..",
        "a@.b": None,
        "a@b.": None,
        "a@b.c d": None,
    },
    identity.contact_phone: {
        "+1 (555) 01": "155501",
        "bob2@x": "2",
        "５５": "",
        "a1@b.c": None,
        None: None,
    },
    identity.normalize_hull_id: {"ab-1 é２c": "AB1C", "--": "", None: None},
    identity.name_key: {
        "John Doe": "doe_j",
        "J. DOE": "doe_j",
        "🐚 Ö": "ö_🐚",
        "Cher": "cher_c",
        "": None,
    },
    numbers.parse_integer: {"12": 12, "-3": -3, "1.0": None, "9" * 20: None},
    numbers.parse_double: {
        **{" 2.5\n": 2.5, ".5": 0.5, "3.": 3.0, "-1e1": -10.0},
        **dict.fromkeys(
            [
                "2.5f",
                "1d",
                "NaN",
                "Infinity",
                "1e999",
                "-1e999",
                "0x1p3",
                ".",
                "٣",
                "",
                None,
            ]
        ),
    },
    numbers.parse_currency: {
        **{
            "$1,234.505": Decimal("1234.51"),
            "-2.345": Decimal("-2.35"),
            "$ 1e2": 100,
            "0.0049999999999": 0,
        },
        **{"1e-999999999": 0, "0e999": 0, "9" * 29: Decimal("9" * 29)},
        **dict.fromkeys(["9" * 30, "1e999999999", "- 1", "(1)", "", None]),
    },
    times.parse_instant: {
        "2025-03-09": utc(2025, 3, 9),
        " 2025-03-09 02:30:00\n": utc(2025, 3, 9, 2, 30),
        "2025-03-09T23:00:00.25-05:00": utc(2025, 3, 10, 4, 0, 0, 250_000),
        "2024-02-29 00:00:01 UTC": utc(2024, 2, 29, 0, 0, 1),
        "0001-01-01T00:00:00Z": utc(1, 1, 1),
        **dict.fromkeys(
            [
                "2025",
                "12:30",
                "2025-02-29",
                "2025-03-09Z",
                "2025-03-09 10:00",
                "2025-03-09 23:59:60",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-03-09 10:00:00.1234567",
                "0000-01-01",
                "2025-03-09 10:00:00 EST",
                "",
                None,
            ]
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(evaluate, function):
    assert evaluate(function, CASES[function]) == CASES[function]


def test_character_ngrams_count_code_points(evaluate):
    cases = {"a🐚b🐚": ["a🐚b", "🐚b🐚"], "aaaa": ["aaa"], "a\nb": ["a\nb"], "ab": []}
    assert evaluate(lambda value: text.character_ngrams(value, 3), cases) == cases


def test_surrogate_key_treats_null_as_empty(evaluate):
    keys = evaluate(
        lambda hull_id: identity.surrogate_key(F.lit("boat"), hull_id),
        ["ABC", "", None],
    )
    assert keys["ABC"] == "fd22e5bc1dc9ed20ea359b5be2b93e34"
    assert keys[None] == keys[""]


def test_rounded_ratio_rounds_exact_halves_away_from_zero(evaluate):
    cases = {"20.1": 5.03, "-20.1": -5.03, "20.099999999999999999": 5.02, "0.01": 0.0}
    for integer_part in (-21, 0, 21):

        def divide_by_four(total, integer_part=integer_part):
            return numbers.rounded_ratio(
                F.lit(integer_part),
                F.lit(4),
                total.cast("decimal(28,18)") - integer_part,
            )

        assert evaluate(divide_by_four, cases) == cases
    assert evaluate(lambda count: numbers.rounded_ratio(F.lit(3), count), [120, 0]) == {
        120: 0.03,
        0: None,
    }


def test_whole_minutes_between_truncates_toward_zero(evaluate):
    start = utc(2025, 1, 1, 0, 0, 59)
    cases = {
        start + timedelta(seconds=seconds): minutes
        for seconds, minutes in [(2, 0), (119, 1), (-61, -1)]
    }
    assert (
        evaluate(lambda end: times.whole_minutes_between(F.lit(start), end), cases)
        == cases
    )


def test_day_and_month_boundaries_use_utc(evaluate):
    days = {
        utc(2025, 7, 1): date(2025, 7, 1),
        utc(1969, 12, 31, 23, 59, 59, 999_999): date(1969, 12, 31),
    }
    months = {timestamp: day.replace(day=1) for timestamp, day in days.items()}
    assert evaluate(times.utc_day, days) == days
    assert (
        evaluate(
            lambda timestamp: times.month_start(times.epoch_month(timestamp)), months
        )
        == months
    )
