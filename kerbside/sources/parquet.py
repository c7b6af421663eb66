"""Read multiple Parquet files as one table, validating the schema of every file.

Spark infers the schema from one file and returns nulls for columns missing from the others. Trips
that lost their taxi IDs this way would bypass the erasure list.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kerbside.sources.schemas import SchemaError, conform_to_schema

_TYPE_MISMATCH_PATTERN = re.compile(
    r"PARQUET_COLUMN_DATA_TYPE_MISMATCH\] (.*?) SQLSTATE"
)
_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)


def read_validated(
    spark: SparkSession, paths: Sequence[str], types: Mapping[str, str]
) -> DataFrame:
    """Read files without casting. Raise ``SchemaError`` naming a file with an invalid schema."""
    df = spark.read.parquet(*paths)
    conform_to_schema(df, types, paths[0])
    if count_input_files(df) > 1:
        for file in _find_files_with_sentinels(spark, paths, df.select(*types).schema):
            conform_to_schema(spark.read.parquet(literal_path(file)), types, file)
    return df


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema that makes the reader fill missing columns with sentinel values."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": _get_sentinel_expr(field)},
            )
            for field in schema
        ]
    )


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Fail the query at run time if a file read with ``with_sentinel_defaults`` lacks a column.

    Intended for streams, whose files can't be validated in advance.
    """
    missing_column = F.coalesce(
        *(F.when(_is_sentinel(field), field.name) for field in df.schema)
    )
    message = F.format_string(
        "%s: column %s is missing", "_metadata.file_path", missing_column
    )
    return df.filter(F.assert_true(missing_column.isNull(), message).isNull())


def count_input_files(df: DataFrame) -> int:
    """Return the number of files that ``df`` is read from."""
    return len(df._jdf.inputFiles())


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List each data file's ``path``, ``length`` and ``modificationTime`` without opening it."""
    files = spark.read.load(pattern, format="binaryFile", recursiveFileLookup=True)
    return files.drop("content")


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _find_files_with_sentinels(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> list:
    """Return the files that yield sentinel values, which indicate missing columns.

    Predicate pushdown skips valid files using their footer statistics. Spark doesn't use those for
    timestamps, so timestamp columns are scanned separately and are the only data actually read.
    """
    df = spark.read.schema(with_sentinel_defaults(schema)).parquet(*paths)

    def scan(timestamp_columns: bool) -> DataFrame:
        fields = (
            field
            for field in schema
            if isinstance(field.dataType, _TIMESTAMP_TYPES) == timestamp_columns
        )
        has_sentinel = reduce(or_, map(_is_sentinel, fields), F.lit(False))
        return df.filter(has_sentinel).select("_metadata.file_path")

    try:
        return [
            unquote(file)
            for (file,) in scan(False).union(scan(True)).distinct().collect()
        ]
    except Py4JJavaError as error:
        if mismatch := _TYPE_MISMATCH_PATTERN.search(str(error)):
            raise SchemaError(mismatch[1]) from error
        raise


def _is_sentinel(field: StructField) -> Column:
    return F.col(field.name) == F.expr(_get_sentinel_expr(field))


def _get_sentinel_expr(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return "'\U0010ffff'"
    if isinstance(data_type, DecimalType):
        return f"CAST('-{'9' * data_type.precision}E-{data_type.scale}' AS {data_type.simpleString()})"
    if isinstance(data_type, _TIMESTAMP_TYPES):
        return f"CAST('9999-01-01' AS {data_type.simpleString()})"
    bits = {ByteType(): 7, ShortType(): 15, IntegerType(): 31}.get(data_type, 63)
    return f"CAST({17 - 2**bits} AS {data_type.simpleString()})"
