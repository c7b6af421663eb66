"""Tests for aggregating fingerprints across documents and updating them from a change log."""

from pyspark.sql import functions as F

from kerbside.llm.fingerprints import (
    NUM_LANES,
    apply_changes,
    fingerprint_documents,
    sum_fingerprints,
)
from tests.llm.corpus import table
from tests.support import assert_rows_equal


def test_group_sum_equals_fingerprint_of_concatenated_paragraphs(spark, no_docs):
    parts = [(1, "a\nb"), (1, "c"), (1, "c"), (1, None), (None, "d"), (None, "")]
    fingerprints = fingerprint_documents(table(spark, parts)).withColumn(
        "lanes", F.col("doc_id")
    )
    expected = fingerprint_documents(table(spark, [(1, "c\nb\nc\na"), (None, "d")]))
    assert_rows_equal(sum_fingerprints(fingerprints, ["lanes"]), expected.collect())
    assert_rows_equal(
        sum_fingerprints(fingerprint_documents(no_docs)), [("0" * 8 * NUM_LANES,)]
    )


def test_incremental_update_matches_full_recompute(spark):
    before = [(1, "a\nb\nb"), (2, "untouched"), (3, "gone")]
    after = [(1, "c\na\nd"), (2, "untouched"), (3, None), (4, "new")]
    change_log = [(1, "b", -2), (1, "c\nd", 1), (3, "gone", -1), (4, "new", 1)]
    change_log += [(2, None, 1), (2, "uncounted", None)]
    changes = table(spark, change_log, "doc_id long, text string, copies int")
    result = apply_changes(fingerprint_documents(table(spark, before)), changes)
    assert_rows_equal(result, fingerprint_documents(table(spark, after)).collect())
