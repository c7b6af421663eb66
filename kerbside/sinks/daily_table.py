"""Parquet trip table partitioned by pickup date."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside import filesystem
from kerbside.session import run_concurrently
from kerbside.sources.schemas import PICKUP_TIME

# Partition value: a pickup date string, or None for trips with a null pickup time.
Day = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_partition_dates(trips: DataFrame) -> set[Day]:
    """Return the distinct pickup dates (partition values) in ``trips``."""
    days = _with_pickup_date(trips).select("pickup_date").distinct()
    return {day for (day,) in days.selectExpr("string(pickup_date)").collect()}


class DailyTripTable:
    """Trips partitioned by ``pickup_date``, so that updates rewrite only the affected partitions.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema_marker = f"{path}/_SCHEMA"
        self._pending_marker = f"{path}/_PENDING_DAYS"
        self._staging = f"{path}/_staging/trips"

    def exists(self) -> bool:
        """Return whether the table has been fully created."""
        return filesystem.read_marker(self.spark, self._schema_marker) is not None

    def create(self, trips: DataFrame) -> None:
        """Create the table from ``trips``, overwriting any existing data."""
        dated_trips = _with_pickup_date(trips)
        _write_daily_partitions(dated_trips, self.path, "static")
        filesystem.write_json(
            self.spark, self._schema_marker, dated_trips.schema.jsonValue()
        )

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the trips with their ``pickup_date``, pruning partitions to ``days`` if given."""
        trips = self._read(self.path)
        if days is None:
            return trips
        pickup_date = F.col("pickup_date")
        date_filter = pickup_date.cast("string").isin(
            [d for d in days if d is not None]
        )
        return trips.filter(
            date_filter | pickup_date.isNull() if None in days else date_filter
        )

    def replace_days(self, days: Collection[Day], trips: DataFrame) -> None:
        """Overwrite the ``days`` partitions with ``trips``, which must not come from this table.

        Partitions with no matching trips are emptied. Safe to retry after a failure.
        """
        self.recover()
        dated_trips = _with_pickup_date(trips).select(*self._schema().fieldNames())
        _write_daily_partitions(dated_trips, self.path, "dynamic")
        # A dynamic overwrite touches only the partitions for which it has rows.
        self._overwrite_days(
            set(days) - get_partition_dates(dated_trips), dated_trips.limit(0)
        )

    def rewrite_days(self, days: Collection[Day], trips: DataFrame) -> None:
        """Like ``replace_days``, but for ``trips`` read from this table.

        Partitions are overwritten individually, so a failure partway would lose the only copy of
        some rows. The new data is therefore staged and marked as pending first, which lets
        ``recover`` finish the swap. Call ``recover`` before reading the trips to be rewritten.
        """
        if filesystem.read_marker(self.spark, self._pending_marker):
            raise RuntimeError(
                f"an earlier rewrite of {self.path} has to be recovered first"
            )
        _write_daily_partitions(
            _with_pickup_date(trips), self._staging, "static", regroup=False
        )
        filesystem.write_json(self.spark, self._pending_marker, list(days))
        self._publish_staged(days)
        filesystem.remove_working_dir(self.spark, self._staging)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Its staged files remain until the next rewrite."""
        pending_days = filesystem.read_marker(self.spark, self._pending_marker)
        if pending_days:
            self._publish_staged(pending_days)

    def leftovers(self) -> list[str]:
        """List orphan files left in hidden folders by interrupted writes. Readers ignore them."""
        globs = (f"{self.path}/[._]*", f"{self.path}/pickup_date=*/[._]*")
        return [
            file
            for glob in globs
            for file in filesystem.list_data_files(self.spark, glob)
        ]

    def _publish_staged(self, days: Collection[Day]) -> None:
        self._overwrite_days(days, self._read(self._staging))
        filesystem.write_json(self.spark, self._pending_marker, [])

    def _overwrite_days(self, days: Collection[Day], trips: DataFrame) -> None:
        """Overwrite each partition folder, also removing orphan files from interrupted writes."""

        def overwrite_partition(day: Day) -> None:
            partition_df = trips.filter(
                F.col("pickup_date").cast("string").eqNullSafe(day)
            )
            partition_path = f"{self.path}/pickup_date={day or _NULL_PARTITION}"
            partition_df.drop("pickup_date").write.mode("overwrite").parquet(
                partition_path
            )

        run_concurrently(
            self.spark, *(partial(overwrite_partition, day) for day in days)
        )

    def _schema(self) -> StructType:
        schema_json = filesystem.read_marker(self.spark, self._schema_marker)
        if schema_json is None:
            raise FileNotFoundError(f"there is no complete trip table at {self.path}")
        return StructType.fromJson(schema_json)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(path)


def _with_pickup_date(trips: DataFrame) -> DataFrame:
    if "pickup_date" in trips.columns:
        return trips
    return trips.withColumn("pickup_date", F.to_date(PICKUP_TIME))


def _write_daily_partitions(
    trips: DataFrame, path: str, overwrite_mode: str, regroup: bool = True
) -> None:
    # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
    df = trips.hint("rebalance", "pickup_date") if regroup else trips
    writer = df.write.partitionBy("pickup_date").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.mode("overwrite").parquet(path)
