"""Declarative data quality checks, evaluated in a single job with one scan per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideledger.operators.reshape import union_all
from tideledger.sources.literals import create_literal_df


@dataclass(frozen=True)
class Check:
    """A validation rule for one column; ``suspect`` is the predicate that selects candidate rows.

    If ``allowed_rows`` is None, each candidate row is a failure. Otherwise each column value
    that occurs in more than ``allowed_rows`` candidate rows counts as one failure.
    """

    name: str
    column: str
    suspect: Column
    allowed_rows: int | None = None

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per failure: the failing rows, or the failing values with their ``count``."""
        candidates_df = df.where(self.suspect)
        if self.allowed_rows is None:
            return candidates_df
        return (
            candidates_df.groupBy(self.column)
            .count()
            .where(F.col("count") > self.allowed_rows)
        )


def not_null(column: str) -> Check:
    """Require the column to be non-null. Empty strings pass."""
    return Check("not_null", column, F.isnull(column))


def unique(column: str) -> Check:
    """Require non-null values to be unique."""
    return Check("unique", column, F.isnotnull(column), allowed_rows=1)


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Require every non-null value to be in ``values``."""
    return Check(
        "accepted_values", column, ~F.col(column).isin(*values), allowed_rows=0
    )


def run_checks(tables: Mapping[str, tuple[DataFrame, Sequence[Check]]]) -> DataFrame:
    """Run each table's checks and return one row per check with its ``failures`` count and ``passed`` flag."""
    check_labels, candidate_dfs = [], []
    for table_name, (df, checks) in tables.items():
        candidate_dfs.append(
            _find_candidate_failures(df, checks, first_number=len(check_labels))
        )
        check_labels += [(table_name, check.name, check.column) for check in checks]

    failure_count = F.when(F.isnull("allowed_rows"), F.count("*")).otherwise(
        (F.count("*") > F.col("allowed_rows")).cast("bigint")
    )
    failures_df = (
        union_all(candidate_dfs)
        .groupBy("number", "allowed_rows", "value")
        .agg(failure_count.alias("failures"))
    )
    all_checks_df = create_literal_df(
        failures_df.sparkSession,
        [
            (check_number, *labels, 0)
            for check_number, labels in enumerate(check_labels)
        ],
        "number int, table_name string, check_name string, column_name string, no_failures bigint",
    )
    totals_df = failures_df.groupBy("number").agg(F.sum("failures").alias("failures"))
    return (
        all_checks_df.join(totals_df, "number", "left")
        .select(
            "table_name",
            "check_name",
            "column_name",
            F.coalesce("failures", "no_failures").alias("failures"),
        )
        .withColumn("passed", F.col("failures") == 0)
    )


def _find_candidate_failures(
    df: DataFrame, checks: Sequence[Check], first_number: int
) -> DataFrame:
    """Return one row per (candidate row, check) pair, including the value for checks that count by value."""

    def build_candidate_struct(check_number: int, check: Check) -> Column:
        value = F.lit(None) if check.allowed_rows is None else F.col(check.column)
        fields = (
            F.lit(check_number).alias("number"),
            F.lit(check.allowed_rows).cast("int").alias("allowed_rows"),
            value.cast("string").alias("value"),
        )
        return F.when(check.suspect, F.struct(*fields))

    candidates = F.array(
        *(
            build_candidate_struct(check_number, check)
            for check_number, check in enumerate(checks, first_number)
        )
    )
    return df.select(F.inline(candidates)).where(F.isnotnull("number"))
