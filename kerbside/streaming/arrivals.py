"""Parquet streaming sources, and a helper to run a query over all available data."""

import logging
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbside import filesystem
from kerbside.sinks.snapshots import SnapshotTable
from kerbside.sources import schemas
from kerbside.sources.parquet import (
    count_input_files,
    list_files,
    with_sentinel_defaults,
    read_validated,
    fail_on_missing_columns,
)
from kerbside.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Limits the work lost when a query is interrupted. Remaining files wait for the next micro-batch.
MAX_FILES_PER_BATCH = 10_000

REPLAY_BATCHES = 3
_MIN_ROWS_PER_FILE = 25_000
_FILE_PATH_COLUMN = "_metadata.file_path"


def inbox(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Stream the files that arrive in a folder or its subfolders, using a fixed schema.

    Files must appear atomically: write them elsewhere, or with a ``_`` prefix, and then rename.
    A file with a missing column fails the stream until the file is fixed.
    """
    filesystem.make_dirs(spark, path)
    schema = with_sentinel_defaults(StructType.fromDDL(schemas.to_ddl(types)))
    return fail_on_missing_columns(_files(spark, path, schema, MAX_FILES_PER_BATCH))


@contextmanager
def replay(
    spark: SparkSession, path: str, types: Mapping[str, str], note_path: str
) -> Iterator[DataFrame]:
    """Replay selected columns of a table as micro-batches. Run the query inside the block.

    The table's files are streamed in place. Files added between runs are picked up by the next
    run. If a file was rewritten or removed the run fails, since its rows can't be retracted and
    may also appear in a new file.

    Micro-batches consist of whole files, so the first run splits one file into temporary parts that
    are streamed instead of it; even a single-file table then yields several batches. The parts are
    deleted when the block succeeds. The marker at ``note_path`` records which file was split.
    """
    source_df = read_validated(spark, [path], types)
    schema = source_df.select(*types).schema
    scratch_path = None
    marker = filesystem.read_marker(spark, note_path)
    if marker and marker["path"] != path:
        raise ValueError(
            f"{marker['path']} was moved or rewritten since it was first streamed"
        )
    manifest = SnapshotTable(spark, f"{note_path}_FILES")
    current_files = list_files(spark, path)
    if marker and manifest.exists():
        if (
            changed_file := manifest.read()
            .join(current_files, current_files.columns, "left_anti")
            .first()
        ):
            raise ValueError(
                f"{changed_file.path} was moved or rewritten since it was first streamed"
            )
    manifest.commit(current_files)

    if marker is None:
        scratch_path = new_scratch_path(spark, "replay")
        files_to_split = [
            file for (file,) in source_df.select(_FILE_PATH_COLUMN).take(1)
        ]
        _write_replay_files(
            source_df.filter(F.col(_FILE_PATH_COLUMN).isin(*files_to_split)).select(
                *types
            ),
            scratch_path,
        )
        part_count = _count_files(spark, scratch_path, schema)
        marker = {
            "path": path,
            "cut": files_to_split,
            "parts": scratch_path,
            "part_count": part_count,
        }
        filesystem.write_json(spark, note_path, marker)
    else:
        filesystem.make_dirs(spark, marker["parts"])
        if not filesystem.exists(spark, f"{note_path}_FINISHED"):
            if _count_files(spark, marker["parts"], schema) < marker["part_count"]:
                raise FileNotFoundError(
                    f"a stopped replay has lost files in {marker['parts']}"
                )
            log.info(
                "resuming a replay with %s, which isn't needed afterwards",
                marker["parts"],
            )

    files_per_batch = min(
        math.ceil(count_input_files(source_df) / REPLAY_BATCHES), MAX_FILES_PER_BATCH
    )
    source_stream = _files(spark, path, schema, files_per_batch).filter(
        ~F.col(_FILE_PATH_COLUMN).isin(*marker["cut"])
    )
    parts_stream = _files(
        spark, marker["parts"], schema, math.ceil(marker["part_count"] / REPLAY_BATCHES)
    )
    yield schemas.conform_to_schema(
        source_stream.select(*types).union(parts_stream), types, path
    )
    filesystem.write_json(spark, f"{note_path}_FINISHED", True)
    if scratch_path:
        filesystem.remove_working_dir(spark, scratch_path)


def process_available_data(writer: DataStreamWriter) -> None:
    """Resume a query from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _files(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    # By default Spark ignores files more than a week older than the newest file it has read.
    return reader.option("maxFileAge", "36500d").parquet(path)


def _write_replay_files(df: DataFrame, path: str) -> None:
    """Write enough files for every micro-batch to get some, ideally one per core."""
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / REPLAY_BATCHES)
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(max(rows_per_core, _MIN_ROWS_PER_FILE), rows_per_batch)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _count_files(spark: SparkSession, path: str, schema: StructType) -> int:
    return count_input_files(spark.read.schema(schema).parquet(path))
