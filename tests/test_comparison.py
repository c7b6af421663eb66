"""Tests for comparing tables as multisets of rows."""

import pytest

from kerbside.operators.comparison import table_diff, tables_equal
from kerbside.sources.schemas import SchemaError
from tests.support import assert_rows_equal


def test_comparison_ignores_row_and_column_order(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (None, None)], "`taxi.id` int, zone string"
    )
    right_df = spark.createDataFrame(
        [(None, None), ("a", 1)], "zone string, `taxi.id` int"
    )
    assert tables_equal(left_df, right_df)


def test_comparison_counts_duplicates_including_all_null_rows(spark):
    left_df = spark.createDataFrame([(None,), (None,), ("a",), ("b",)], "zone string")
    right_df = spark.createDataFrame([(None,), ("A",), ("b",)], "zone string")
    assert_rows_equal(
        table_diff(left_df, right_df), [(None, 2, 1), ("a", 1, 0), ("A", 0, 1)]
    )
    assert not tables_equal(left_df, right_df)


def test_comparison_rejects_mismatched_column_names(spark):
    left_df = spark.range(1).toDF("zone")
    right_df = spark.range(1).toDF("borough")
    assert not tables_equal(left_df, right_df)
    with pytest.raises(SchemaError, match="borough, zone"):
        table_diff(left_df, right_df)
