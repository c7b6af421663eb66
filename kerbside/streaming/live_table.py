"""Tables maintained by streaming queries, with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kerbside.sinks.layered import LayeredTable
from kerbside.sinks.snapshots import SnapshotTable

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamingTable:
    """A ``stream`` writer to start with any trigger, and a ``read`` function for its current table.

    The table and the stream's checkpoint share a folder and must stay in sync. To start from
    scratch, use a new folder.
    """

    stream: DataStreamWriter
    read: Callable[[], DataFrame]


def create_checkpointed_writer(rows: DataFrame, folder: str) -> DataStreamWriter:
    """Create a stream writer with its checkpoint under ``folder``."""
    return rows.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def create_append_table(rows: DataFrame, folder: str) -> StreamingTable:
    """Append a stream to a Parquet table. The sink's metadata log hides a failed batch's files."""
    path = f"{folder}/table"
    writer = (
        create_checkpointed_writer(rows, folder).format("parquet").option("path", path)
    )
    return StreamingTable(
        writer, lambda: rows.sparkSession.read.schema(rows.schema).parquet(path)
    )


def create_running_totals_table(
    rows: DataFrame, folder: str, total: Transform, merge: Transform, view: Transform
) -> StreamingTable:
    """Maintain running totals of a stream in a table with low-cardinality keys, such as zones.

    ``total`` aggregates a micro-batch to one row per key. ``merge`` re-aggregates the union of
    those rows and the stored ones to one row per key. ``view`` selects what readers see.
    """
    spark, path = rows.sparkSession, f"{folder}/table"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_idempotently(
            SnapshotTable(spark, path), total(batch_df), batch_id, merge
        )

    def read() -> DataFrame:
        table = SnapshotTable(spark, path)
        return view(
            table.read() if table.exists() else merge(total(create_empty_batch(rows)))
        )

    return StreamingTable(
        create_checkpointed_writer(rows, folder).foreachBatch(process_batch), read
    )


def create_layered_totals_table(
    rows: DataFrame, folder: str, total: Transform, merge: Transform, view: Transform
) -> StreamingTable:
    """Like ``create_running_totals_table``, for unbounded keys: batches write only changed keys."""
    schema = total(create_empty_batch(rows)).schema

    def open_table() -> LayeredTable:
        return LayeredTable(
            rows.sparkSession, f"{folder}/table", schema, merge, schema.names[0]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = open_table()
        if is_batch_pending(table, batch_id):
            with cached(total(batch_df)) as totals:
                table.add(totals, batch_id=batch_id)

    writer = create_checkpointed_writer(rows, folder).foreachBatch(process_batch)
    return StreamingTable(writer, lambda: view(open_table().read()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch of a stream, used to derive a table's schema before data arrives."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)


def merge_batch_idempotently(
    table: SnapshotTable, totals: DataFrame, batch_id: int, merge: Transform
) -> None:
    """Merge a batch's totals into ``table``, unless an interrupted run already committed them."""
    if is_batch_pending(table, batch_id):
        table.commit(merge(table.with_rows(totals)), batch_id=batch_id)


def is_batch_pending(table: SnapshotTable | LayeredTable, batch_id: int) -> bool:
    """Return whether ``table`` still needs this batch. Its ID commits atomically with the rows."""
    last_batch_id = table.notes.get("batch_id", -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise RuntimeError(
            f"{table.path} ends with batch {last_batch_id}, but the stream is at batch {batch_id}:"
            " the table and the checkpoint don't belong together"
        )
    return batch_id > last_batch_id
