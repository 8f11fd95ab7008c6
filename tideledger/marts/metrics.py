"""Long-format metrics: one row per metric and dimension value.

Revenue is grouped by owner and work orders by vendor, so a wide table would be mostly nulls.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideledger.functions.identity import surrogate_key
from tideledger.operators.reshape import explode_variants, union_all
from tideledger.sources.literals import create_literal_df

METRIC_KEY = ("metric_group", "dimension_type", "dimension_value", "metric_name")
COMPANY_DIMENSION = {"dimension_type": "COMPANY", "dimension_value": "ALL"}


@dataclass(frozen=True)
class Metric:
    """A metric computed from aggregated totals, emitted only for rows where ``applies`` is true."""

    group: str
    name: str
    unit: str
    value: Column
    applies: Column | bool = True


def aggregate_by_dimension(
    df: DataFrame, dimension_type: str, dimension_col: str
) -> DataFrame:
    """Sum all other columns per value of ``dimension_col`` and company-wide, in a single aggregation.

    Unlike a rollup, this returns the company row even for empty input.
    """
    measures = [name for name in df.columns if name != dimension_col]
    row_dimension = {
        "dimension_type": dimension_type,
        "dimension_value": F.col(dimension_col),
    }
    company_row = create_literal_df(
        df.sparkSession,
        [tuple(COMPANY_DIMENSION.values())],
        "dimension_type string, dimension_value string",
    )
    expanded = union_all(
        [
            df.select(explode_variants(row_dimension, COMPANY_DIMENSION), *measures),
            company_row,
        ]
    )
    return expanded.groupBy(*COMPANY_DIMENSION).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def unpivot_metrics(totals: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Unpivot each row from ``aggregate_by_dimension`` into one row per applicable metric."""
    variants = (
        {
            "metric_group": metric.group,
            "metric_name": metric.name,
            "metric_value": metric.value.cast("double"),
            "unit": metric.unit,
            "applies": metric.applies,
        }
        for metric in metrics
    )
    unpivoted = totals.select(*COMPANY_DIMENSION, explode_variants(*variants))
    return unpivoted.where("applies").select(*METRIC_KEY, "metric_value", "unit")


def with_metric_id(metrics: DataFrame) -> DataFrame:
    """Prepend a deterministic surrogate key column, ``metric_id``."""
    return metrics.select(surrogate_key(*METRIC_KEY).alias("metric_id"), "*")
