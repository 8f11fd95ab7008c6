"""Tests for Parquet compression."""

import pyarrow.parquet as pq

from tideledger.sources.scratch import materialize


def test_tables_and_scratch_files_use_zstd_compression(spark, warehouse):
    df = spark.range(0, 10, 1, 1)
    for stored_df in (warehouse["items"].replace(df).read(), materialize(df, "items")):
        [file] = stored_df.inputFiles()
        assert (
            pq.read_metadata(file.removeprefix("file:"))
            .row_group(0)
            .column(0)
            .compression
            == "ZSTD"
        )
