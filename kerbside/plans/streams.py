"""Jobs that incrementally update the streaming tables in ``kerbside.streaming``.

Given an ``inbox``, a job processes the Parquet files added to ``<inbox>/trips`` since its last
run with the same ``output_dir``, then stops; it is meant to be run on a schedule. Without one, it
backfills the streaming table by replaying the files of the stored trip table, and later runs
pick up any files added since.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import cleaning
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import CORE_COLUMNS, ERASURE_TYPES, TRIP_TYPES
from kerbside.streaming import arrivals, erasure, tables
from kerbside.streaming.live_table import StreamingTable
from kerbside.workspace import resolve_output_folder


class StreamingTripInputs(TripInputs):
    """Job inputs whose ``trips`` are streamed from an inbox or replayed from the stored table."""

    def __init__(
        self,
        batch_inputs: TripInputs,
        table_name: str,
        output_dir: str | None,
        inbox: str | None,
        extra_columns: Sequence[str] = (),
    ) -> None:
        super().__init__(batch_inputs.spark, batch_inputs.path, batch_inputs.rules)
        self.folder = (
            f"{resolve_output_folder(self.spark, output_dir)}/live/{table_name}"
        )
        self._inbox = inbox
        self._trip_types = {
            name: TRIP_TYPES[name] for name in (*CORE_COLUMNS, *extra_columns)
        }
        self._replays = ExitStack()

    @cached_property
    def trips(self) -> DataFrame:
        """Streaming DataFrame of trips."""
        return self._stream("trips", self._trip_types)

    @cached_property
    def requests(self) -> DataFrame:
        """Streaming DataFrame of erasure requests."""
        return self._stream("erased_taxis", ERASURE_TYPES)

    def update(self, table: StreamingTable) -> DataFrame:
        """Process all available data and return the updated table."""
        with self._replays:
            arrivals.process_available_data(table.stream)
        return table.read()

    def _stream(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        if self._inbox:
            return arrivals.inbox(self.spark, f"{self._inbox}/{name}", column_types)
        marker_path = f"{self.folder}/_REPLAY_{name}"
        replay = arrivals.replay(
            self.spark, self.table_path(name), column_types, marker_path
        )
        return self._replays.enter_context(replay)


def stream_geocoded_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    inbox: str | None = None,
) -> DataFrame:
    """Clean and geocode trips as they arrive, appending each to a table exactly once."""
    batch_inputs = TripInputs(spark, data_dir, rules)
    data = StreamingTripInputs(batch_inputs, "geocoded_trips", output_dir, inbox)
    return data.update(tables.geocoded_trips(data.reportable(), data.folder))


def stream_distinct_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate cleaned trips as they arrive, storing the first occurrence of each."""
    batch_inputs = TripInputs(spark, data_dir, rules)
    data = StreamingTripInputs(batch_inputs, "distinct_trips", output_dir, inbox)
    return data.update(tables.distinct_trips(data.cleaned(), data.folder))


def stream_dropoff_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    inbox: str | None = None,
) -> DataFrame:
    """Update the stored dropoff statistics per zone as trips arrive."""
    batch_inputs = TripInputs(spark, data_dir, rules)
    data = StreamingTripInputs(batch_inputs, "dropoff_stats", output_dir, inbox)
    return data.update(tables.dropoff_stats(data.reportable(), data.folder))


def stream_hourly_zone_pickups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    inbox: str | None = None,
) -> DataFrame:
    """Update the counts of pickups and late-arriving pickups per zone and clock hour."""
    batch_inputs = TripInputs(spark, data_dir, rules)
    data = StreamingTripInputs(
        batch_inputs, "hourly_pickups", output_dir, inbox, ["received_at"]
    )
    return data.update(tables.hourly_pickups(data.reportable(), data.folder))


def stream_top_dropoffs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    inbox: str | None = None,
) -> DataFrame:
    """Update the top five dropoff zones per pickup zone as trips arrive."""
    batch_inputs = TripInputs(spark, data_dir, rules)
    data = StreamingTripInputs(batch_inputs, "top_dropoffs", output_dir, inbox)
    return data.update(tables.top_dropoffs(data.reportable(), data.folder))


def stream_taxi_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    inbox: str | None = None,
) -> DataFrame:
    """Update each taxi's totals and last known cell as trips arrive."""
    batch_inputs = TripInputs(spark, data_dir, rules)
    data = StreamingTripInputs(batch_inputs, "taxi_activity", output_dir, inbox)
    return data.update(tables.taxi_activity(data.capped(), data.folder))


def stream_erasure_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    inbox: str | None = None,
    buckets: int = erasure.LEDGER_BUCKETS,
) -> DataFrame:
    """Update the fare-by-distance report as trips and erasure requests arrive.

    Requests arrive in ``<inbox>/erased_taxis`` as Parquet files with a ``taxi_id`` column. Taxis
    already on the erasure list are excluded up front. A replay instead streams that list as
    requests spread across batches, so that most arrive after some of their taxi's trips.
    """
    batch_inputs = TripInputs(spark, data_dir, rules)
    data = StreamingTripInputs(batch_inputs, "fares_with_erasure", output_dir, inbox)
    source_trips = data.retained() if inbox else data.trips
    trips = cleaning.filter_positive_distance(
        cleaning.filter_in_period(source_trips, rules)
    )
    return data.update(
        erasure.fares_with_erasure(trips, data.requests, data.folder, buckets)
    )
