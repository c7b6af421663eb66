"""Overwrite-mode writers for CSV reports and plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's CSV writer trims whitespace by default, which would merge distinct zone names.
_WRITE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Round-trips values exactly, preserving embedded line breaks and keeping "" distinct from null.
# Empty fields are read as null anyway, so nullValue only needs to be an unused sentinel.
VERBATIM_READ_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": "\uffffnull\uffff",
}


def write_csv(
    df: DataFrame, path: str, *, single_file: bool = False, order_by: Sequence[str] = ()
) -> None:
    """Overwrite the folder ``path`` with ``df`` as CSV with a header.

    ``single_file`` is meant for aggregated reports. Only the final rows pass through the single
    write task; the upstream aggregation still runs in parallel.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = (
            df.sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
        )
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def write_partitioned_csv(report: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite ``path`` with CSV partitioned by ``partition_column``, one file per partition."""
    writer = report.repartition(partition_column).write.partitionBy(partition_column)
    writer.mode("overwrite").options(
        partitionOverwriteMode="static", **_WRITE_OPTIONS
    ).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report, preserving values exactly as written."""
    return spark.read.schema(schema).options(**VERBATIM_READ_OPTIONS).csv(path)


def publish_report(
    report: DataFrame, path: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write a report as a single CSV file and read it back."""
    write_csv(report, path, single_file=True, order_by=order_by)
    return read_report(report.sparkSession, path, report.schema)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
