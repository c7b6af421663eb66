"""Readers for CSV erasure lists and zone lookups, from files or from tables of raw lines.

Fields are read by position with a fixed schema; the header is skipped regardless of its content.
Numbers are read as strings and then cast, so a malformed value becomes null without dropping the
rest of its line or failing the load.

A table of raw lines has the columns ``file_name``, ``line_no`` and ``line``. Each line is parsed
independently, so no file is reassembled in a single task, and every parsed row can be traced to
its source line.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.numbers import parse_bigint

ERASURE_SCHEMA = "taxi_id string"
ZONE_SCHEMA = "h3_index string, zone string, borough string"

# The CSV parser accepts an unclosed quote, but such a line must not erase a taxi. Using a Unicode
# noncharacter as the quote character leaves the real quotes in the field for strict validation.
_ERASURE_OPTIONS = {"quote": "\ufffe"}

# The parser treats U+FFFF as a line ending, and U+FFFE is the quote character above. Both are
# escaped before parsing, with a third noncharacter as the escape prefix.
_ESCAPES = {"\ufdd0": "\ufdd0a", "\ufffe": "\ufdd0b", "\uffff": "\ufdd0c"}

# The three fields of a zone line, each with an optional quoted part that may contain commas.
_ZONE_FIELDS_PATTERN = r'(?s)^(?:(?:"(?:[^"\\]++|\\.)*+")?[^,]*+,?){3}'


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files that have a header, using a fixed schema."""
    return (
        spark.read.schema(schema)
        .options(**{"header": "true", **(options or {})})
        .csv(path)
    )


def read_erasure_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``taxi_id`` from each line of the erasure files at ``path``; null if malformed."""
    raw_df = read_csv(spark, path, ERASURE_SCHEMA, _ERASURE_OPTIONS)
    return raw_df.select(_parse_taxi_id(F.col("taxi_id")).alias("taxi_id"))


def read_zone_cells(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read ``h3_index``, ``zone`` and ``borough`` from the lookup files at ``path``."""
    raw_df = read_csv(spark, path, ZONE_SCHEMA, options)
    return raw_df.withColumn("h3_index", parse_bigint(F.col("h3_index")))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and the header line of each file."""
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return lines.filter("trim(line) <> ''").join(
        headers, ["file_name", "line_no"], "left_anti"
    )


def parse_erasure_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of erasure files, adding ``taxi_id`` (null if malformed)."""
    parsed_df = _parse_csv_fields(
        lines, F.substring_index("line", ",", 1), ERASURE_SCHEMA, _ERASURE_OPTIONS
    )
    return parsed_df.withColumn("taxi_id", _parse_taxi_id(F.col("taxi_id")))


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of lookup files, adding ``h3_index``, ``zone`` and ``borough``."""
    parsed_df = _parse_csv_fields(
        lines, F.regexp_extract("line", _ZONE_FIELDS_PATTERN, 0), ZONE_SCHEMA, {}
    )
    return parsed_df.withColumn("h3_index", parse_bigint(F.col("h3_index")))


def _parse_csv_fields(
    lines: DataFrame, csv_text: Column, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Parse only the ``csv_text`` part of each line, as the parser fails on thousands of fields."""
    for character, escaped in _ESCAPES.items():
        csv_text = F.replace(csv_text, F.lit(character), F.lit(escaped))
    # Unpacking with inline() parses a line once, however many later filters use its fields.
    parsed_df = filter_data_lines(lines).select(
        "*", F.inline(F.array(F.from_csv(csv_text, schema, options)))
    )
    field_names = parsed_df.columns[len(lines.columns) :]
    return parsed_df.withColumns({name: _unescape(F.col(name)) for name in field_names})


def _unescape(field: Column) -> Column:
    for character, escaped in reversed(_ESCAPES.items()):
        field = F.replace(field, F.lit(escaped), F.lit(character))
    return field


def _parse_taxi_id(field: Column) -> Column:
    return parse_bigint(F.regexp_replace(field, r'^"(.*)"\z', "$1"))
