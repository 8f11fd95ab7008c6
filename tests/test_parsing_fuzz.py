"""Fuzz the parsers against pure Python reference implementations using randomly mutated synthetic values."""

import math
import random
import re
import string
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest

from tideledger.functions.identity import contact_email
from tideledger.functions.numbers import parse_currency, parse_double
from tideledger.functions.text import WHITESPACE
from tideledger.functions.times import parse_instant

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z| UTC|[+-]\d\d:[0-5]\d)?)?",
    re.ASCII,
)


def plain_double(text):
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def plain_currency(text):
    text = text.replace("$", "").replace(",", "").strip(WHITESPACE)
    if not NUMBER_PATTERN.fullmatch(text) or abs(float(text)) >= 1e29:
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=38))


def plain_instant(text):
    if not TIMESTAMP_PATTERN.fullmatch(text):
        return None
    try:
        timestamp = datetime.fromisoformat(text.replace(" UTC", "Z"))
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def plain_email(text):
    local_part, _, domain = text.partition("@")
    is_email = (
        local_part
        and "@" not in domain
        and "." in domain[1:-1]
        and not set(text) & set(string.whitespace)
    )
    return text.lower() if is_email else None


CASES = [
    (parse_double, plain_double, ["2.5", "-1e1", ".5", "10"]),
    (parse_currency, plain_currency, ["$1,234.505", "-0.005", "1e2", "80"]),
    (
        parse_instant,
        plain_instant,
        ["2024-02-29", "2025-03-09 02:30:00 UTC", "2025-11-30T23:59:59.125-05:30"],
    ),
    (contact_email, plain_email, ["A@b.c", "É.lee@mail.example"]),
]


@pytest.mark.parametrize(
    ("parse", "plain", "seeds"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_parser_matches_python_reference(spark, parse, plain, seeds):
    rng = random.Random(8)
    texts = []
    for text in seeds * 5_000:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            replacement = rng.choice(
                ["", rng.choice(string.digits), rng.choice("@.+-:eEdTZ$, \t\n\xa0٣")]
            )
            text = text[:index] + replacement + text[index + rng.choice([0, 1, 1, 4]) :]
        texts.append(text)

    parsed = (
        spark.createDataFrame(pa.table({"text": texts}))
        .select("text", parse("text").alias("value"))
        .toArrow()
    )
    mismatches = [
        row
        for row in parsed.to_pylist()
        if row["value"] != plain(row["text"].strip(WHITESPACE))
    ]
    assert mismatches == []
