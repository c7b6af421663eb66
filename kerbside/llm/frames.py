"""Helpers for running Python over DataFrame rows in bounded memory, and for size-aware joins."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kerbside.operators.joins import broadcast_limit
from kerbside.session import set_conf_if_unset

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024
ROWS_PER_CHUNK = 128

# Ratio of a broadcast table's memory footprint, while being built and sent, to its raw data size.
_BROADCAST_OVERHEAD = 4


def sanitize_text(column: str | Column = "text") -> Column:
    """Sanitize operator input, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-at-a-time function as an Arrow UDF."""
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in _iter_rows(columns)], arrow_type)

    apply.__name__ = func.__name__
    # Mark as nondeterministic so the optimizer doesn't inline the call into each filter that uses it.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, as tuples, through a function that yields tuples."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(
            row for batch in batches for row in _iter_rows(batch.columns)
        )
        for chunk in iter_chunks(output_rows, ROWS_PER_CHUNK):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, spark_type)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the tuples it yields into rows."""

    def apply(partition: Iterator[tuple]) -> Iterator[tuple]:
        for row in partition:
            yield from func(*row)

    apply.__name__ = func.__name__
    return map_partitions(df, apply, schema)


def map_groups(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    order: Sequence = (),
) -> DataFrame:
    """Group by the first column and call ``func(key, rows)``, with the key removed from the rows.

    Each group's rows are streamed in the given order, so a group is never fully loaded into memory
    unless ``func`` buffers it.
    """
    key_col = df.columns[0]

    def apply(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(partition, itemgetter(0)):
            yield from func(key, (row[1:] for row in group))

    apply.__name__ = func.__name__
    return map_partitions(
        df.repartition(key_col).sortWithinPartitions(key_col, *order), apply, schema
    )


def iter_chunks(
    items: Iterable, size: int, weight: Callable = lambda item: 1
) -> Iterator[list]:
    """Yield consecutive chunks of items, ending each once its total weight reaches ``size``."""
    chunk, chunk_weight = [], 0
    for item in items:
        chunk.append(item)
        chunk_weight += weight(item)
        if chunk_weight >= size:
            yield chunk
            chunk, chunk_weight = [], 0
    if chunk:
        yield chunk


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 16) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its measured size is within the limit.

    Otherwise, hint a sort-merge join, in which adaptive query execution splits skewed keys.
    """
    return df.hint("broadcast" if _is_broadcastable(df, row_bytes) else "merge")


def join_by_doc_id(docs: DataFrame, subset_df: DataFrame) -> DataFrame:
    """Join documents on ``doc_id`` with a checkpointed DataFrame that covers a subset of them.

    If its IDs are small enough to broadcast, unmatched documents are dropped before the shuffle.
    """
    if _is_broadcastable(subset_df, 8):
        docs = docs.join(F.broadcast(subset_df.select("doc_id")), "doc_id", "left_semi")
    return docs.join(subset_df.hint("merge"), "doc_id")


def _is_broadcastable(df: DataFrame, row_bytes: Column | int) -> bool:
    (total_bytes,) = df.agg(F.sum(F.lit(row_bytes))).first()
    return (total_bytes or 0) * _BROADCAST_OVERHEAD <= broadcast_limit(df.sparkSession)


def _iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), ROWS_PER_CHUNK):
        yield from zip(
            *(column.slice(start, ROWS_PER_CHUNK).to_pylist() for column in columns)
        )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset; with Spark's default, long texts can exhaust worker memory."""
    set_conf_if_unset(spark, ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
