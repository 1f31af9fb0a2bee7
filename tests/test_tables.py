"""Input tables are checked against their required columns when read."""

import os

import pytest

from tarmac.sources import tables as T


def test_tables_of_every_scale_have_the_required_columns(spark, data_root):
    for scale in ("sf0.001", "sf0.01", "odd"):
        for name in T.SCHEMAS:
            T.read_table(spark, os.path.join(data_root, scale), name)


def test_missing_or_retyped_column_fails_at_read(spark, scratch):
    spark.createDataFrame([("a", "x")], "source string, value string").write.parquet(
        T.table_path(os.path.join(scratch, "missing"), T.LANDING_LINES))
    with pytest.raises(ValueError, match="no column line_number"):
        T.landing_lines(spark, os.path.join(scratch, "missing"))
    spark.createDataFrame([("a", "1", "x")], "source string, line_number string, value string").write.parquet(
        T.table_path(os.path.join(scratch, "retyped"), T.LANDING_LINES))
    with pytest.raises(ValueError, match="expected bigint"):
        T.landing_lines(spark, os.path.join(scratch, "retyped"))
