"""Readers for the Parquet input tables."""

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import run_concurrently
from kerbside.sources import schemas
from kerbside.sources.parquet import read_validated

TRIP_FILE_PATTERN = "trips*.parquet"


def read_trips(spark: SparkSession, *patterns: str) -> DataFrame:
    """Read trip files from paths or glob patterns, validating the core columns of each file."""
    trips = read_validated(spark, patterns, schemas.CORE_TYPES)
    return schemas.conform_to_schema(
        trips, schemas.TRIP_TYPES, patterns[0], required=schemas.CORE_COLUMNS
    )


class InputFolder:
    """A folder with one ``<table>.parquet`` file or directory per input table.

    Trips are read from every path matching ``trips*.parquet``. Each table is loaded and its schema
    validated on first access, so only the tables that a job uses need to exist.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table_path(self, name: str) -> str:
        """Return the path or glob pattern of the named table."""
        return f"{self.path}/" + (
            TRIP_FILE_PATTERN if name == "trips" else f"{name}.parquet"
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Load several tables concurrently, since each runs a small job to read its schema."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    @cached_property
    def trips(self) -> DataFrame:
        """Raw trip records from the meters."""
        return read_trips(self.spark, self.table_path("trips"))

    @cached_property
    def resent_trips(self) -> DataFrame:
        """A full redelivery of the trips for some pickup dates."""
        return read_trips(self.spark, self.table_path("resent_trips"))

    @cached_property
    def text_time_trips(self) -> DataFrame:
        """Trips from an export that stores the pickup time as a string."""
        return self._table("text_time_trips", schemas.TEXT_TIME_TRIP_TYPES)

    @cached_property
    def erased_taxis(self) -> DataFrame:
        """The current erasure list: taxis whose trips must be deleted."""
        return self._table("erased_taxis", schemas.ERASURE_TYPES)

    @cached_property
    def zone_cells(self) -> DataFrame:
        """The lookup table from H3 index to zone and borough."""
        return self._table("zone_cells", schemas.ZONE_CELL_TYPES)

    @cached_property
    def erasure_file_lines(self) -> DataFrame:
        """Raw lines of erasure files not yet merged into the erasure list."""
        return self._table("erasure_file_lines", schemas.FILE_LINE_TYPES)

    @cached_property
    def zone_file_lines(self) -> DataFrame:
        """Raw lines of files that update the zone lookup."""
        return self._table("zone_file_lines", schemas.FILE_LINE_TYPES)

    def _table(self, name: str, types: Mapping[str, str]) -> DataFrame:
        path = self.table_path(name)
        return schemas.conform_to_schema(
            read_validated(self.spark, [path], types), types, path
        )
