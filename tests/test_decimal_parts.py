"""Tests that split_decimal handles doubles consistently regardless of digit count."""

from decimal import Decimal

from pyspark.sql import functions as F

from tideledger.functions.numbers import split_decimal


def test_split_decimal_preserves_input_digits(spark):
    texts = [
        "0",
        "0.001",
        "-0.001",
        "1.005",
        "-2.75",
        "0.0005",
        "999999.999",
        "1000000.001",
        "0.30000000000000004",
    ]
    df = spark.range(1).select(F.explode(F.lit([*texts, "3e15"])).alias("text"))
    for text, *parts in df.select(
        "text", *split_decimal(F.col("text").cast("double"))
    ).collect():
        assert parts == [*divmod(Decimal(text), 1), None]
