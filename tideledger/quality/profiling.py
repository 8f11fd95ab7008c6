"""Profile the raw string columns, whose contents are not constrained by a schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.functions.text import is_blank
from tideledger.jobs import job
from tideledger.operators.reshape import union_all
from tideledger.sources.literals import create_literal_df
from tideledger.sources.raw import RawLogs


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every string column of the given tables from its value counts."""
    unpivoted_dfs, placeholder_rows = [], []
    for table_name, df in tables.items():
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        placeholder_rows += [(table_name, name, 0) for name in string_cols]
        unpivoted_dfs.append(
            df.unpivot([], string_cols, "column_name", "value").withColumn(
                "table_name", F.lit(table_name)
            )
        )
    value_counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Zero-count placeholders keep the columns of empty tables in the profile.
    placeholder_df = create_literal_df(
        value_counts_df.sparkSession,
        placeholder_rows,
        "table_name string, column_name string, rows bigint",
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    most_frequent = F.min(
        F.when(
            F.isnotnull("value"), F.struct((-F.col("rows")).alias("rarity"), "value")
        )
    )
    return (
        union_all([value_counts_df, placeholder_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(F.isnull("value")).alias("null_count"),
            count_rows_where(is_blank("value")).alias("blank_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


@job
def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, blank and distinct counts, maximum length and most frequent value for each raw string column."""
    return profile_text_columns(RawLogs.read(spark, data_dir).by_table())
