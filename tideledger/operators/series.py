"""Running totals and gap filling over rows that are already aggregated per step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS_PER_BLOCK = 4_096


def with_running_total(
    histogram: DataFrame, group_cols: Sequence[str], step_col: str, count_col: str
) -> DataFrame:
    """Add the ``running_total`` of ``count_col`` ordered by the integer ``step_col``, and the ``group_total``.

    ``histogram`` must have one row per group and step, and is read twice. To avoid processing a whole
    group in one task, sums are computed within fixed-size blocks and offset by earlier block totals.
    """
    # Wrapping the group columns in a struct makes the join null-safe.
    block_key = F.struct(
        *group_cols, F.floor(F.col(step_col) / STEPS_PER_BLOCK).alias("number")
    )
    with_blocks = histogram.withColumn("_block", block_key)
    group_window = Window.partitionBy(*(f"_block.{name}" for name in group_cols))
    offsets = (
        with_blocks.groupBy("_block")
        .agg(F.sum(count_col).alias("_sum"))
        .select(
            "_block",
            (
                F.sum("_sum").over(group_window.orderBy("_block.number"))
                - F.col("_sum")
            ).alias("_before"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    block_running_total = F.sum(count_col).over(
        Window.partitionBy("_block").orderBy(step_col)
    )
    totals = with_blocks.join(offsets, "_block").withColumn(
        "running_total", F.col("_before") + block_running_total
    )
    return totals.drop("_block", "_before")


def fill_gaps(
    series: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a row for each missing integer period in a group, filling the measure columns with 0.

    ``series`` must have one row per group and period, so group size is bounded by the period count.
    Each group spans its minimum to maximum period, extended to ``first`` and ``last`` if given.
    """
    current_period = F.col(period_col)
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    start = (
        current_period
        if first is None
        else F.when(
            F.lag(period_col).over(window).isNull(), F.least(current_period, first)
        )
    )
    end = current_period if last is None else F.greatest(current_period, last)
    spans = series.withColumns(
        {
            "_from": F.coalesce(start, current_period),
            "_to": F.coalesce(F.lead(period_col).over(window) - 1, end),
        }
    )
    measure_cols = [
        name for name in series.columns if name not in (*group_cols, period_col)
    ]
    return spans.withColumn("_period", F.explode(F.sequence("_from", "_to"))).select(
        *group_cols,
        F.col("_period").alias(period_col),
        *(
            F.when(F.col("_period") == current_period, F.col(name))
            .otherwise(0)
            .alias(name)
            for name in measure_cols
        ),
    )
