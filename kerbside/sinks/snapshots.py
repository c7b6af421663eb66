"""Versioned Parquet table that supports read-modify-write updates."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside import filesystem


class SnapshotTable:
    """A summary, list or lookup table that is updated atomically.

    Overwriting a folder with rows read from it loses the table if the job fails partway. Versions
    therefore alternate between two folders, and a version becomes visible only once its
    ``_COMMIT`` marker exists. The marker also stores the caller's metadata (``notes``), such as
    the processed batches, keeping data and metadata consistent. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        markers = (
            filesystem.read_marker(spark, self._marker(version)) for version in (0, 1)
        )
        self._current = max(
            filter(None, markers), key=lambda m: m["version"], default=None
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current is not None

    @property
    def notes(self) -> dict[str, Any]:
        """Caller metadata committed with the current version."""
        return self._current["notes"] if self._current else {}

    def read(self) -> DataFrame:
        """Read the current version. It stays readable until the second subsequent commit."""
        if not self._current:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        schema = StructType.fromJson(self._current["schema"])
        return self.spark.read.schema(schema).parquet(
            self._folder(self._current["version"])
        )

    def with_rows(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the matching columns of the current version, if one exists."""
        return self.read().select(df.columns).union(df) if self.exists() else df

    def commit(self, df: DataFrame, **notes: Any) -> None:
        """Commit ``df`` as the table's new version."""
        version = self._current["version"] + 1 if self._current else 0
        df.write.mode("overwrite").parquet(self._folder(version))
        marker = {"version": version, "notes": notes, "schema": df.schema.jsonValue()}
        filesystem.write_json(self.spark, self._marker(version), marker)
        self._current = marker

    def add_new(self, df: DataFrame) -> None:
        """Add the rows of ``df`` to the table and deduplicate the result."""
        self.commit(self.with_rows(df).distinct())

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot_{version % 2}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/_COMMIT"
