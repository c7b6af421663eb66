"""Test that streaming results are independent of batching, arrival order and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbside.operators import comparison, joins
from kerbside.plans import sql, streams
from kerbside.plans.catalog import discover_jobs
from kerbside.sinks.layered import LayeredTable
from kerbside.sinks.snapshots import SnapshotTable
from kerbside.workspace import get_shared_folder
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    cell,
    data_files,
    stopped_at,
    trip,
    write_inputs,
    write_table,
)

STREAM_JOBS = [name for name in discover_jobs() if name.startswith("stream_")]


def list_committed_batches(output_dir) -> list:
    return sorted(output_dir.glob("live/*/checkpoint/commits/[0-9]*"))


def read_parquet_rows(files) -> list[dict]:
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the inbox and simulates a scheduled job run."""
    static_dir = write_inputs(tmp_path / "static")
    inbox = tmp_path / "inbox"

    def run_job(job, data_dir=static_dir, **tables):
        for table, rows in tables.items():
            file_index = len(list(inbox.glob(f"{table}/*")))
            write_table(inbox / table / f"{file_index}.parquet", table, rows)
        return job(spark, data_dir, str(tmp_path), inbox=str(inbox))

    return run_job


def test_interrupted_replay_fails_if_files_have_expired(spark, odd_data, tmp_path):
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    with stopped_at(SnapshotTable, "commit", call=2):
        streams.stream_dropoff_stats(spark, odd_data, str(tmp_path))
    (replay_dir,) = set(shared_dir.iterdir()) - paths_before
    data_files(replay_dir)[-1].unlink()
    with pytest.raises(FileNotFoundError, match="has lost files"):
        streams.stream_dropoff_stats(spark, odd_data, str(tmp_path))


def test_processes_new_file_regardless_of_modification_time(deliver, tmp_path):
    deliver(streams.stream_dropoff_stats, trips=[trip()])
    old_file = tmp_path / "inbox" / "trips" / "from the archive" / "old.parquet"
    write_table(old_file, "trips", [trip()])
    os.utime(old_file, (1e9, 1e9))
    assert_rows_equal(deliver(streams.stream_dropoff_stats), [("B", 2, 10.0, 2.0)])


def test_missing_taxi_id_column_fails_stream_until_file_is_fixed(deliver, tmp_path):
    file = tmp_path / "inbox" / "trips" / "faulty.parquet"
    write_table(file, "trips", [trip()])
    pq.write_table(pq.read_table(file).drop_columns("taxi_id"), file)
    with pytest.raises(Exception, match="faulty.parquet: column taxi_id is missing"):
        deliver(streams.stream_dropoff_stats)
    write_table(file, "trips", [trip()])
    assert_rows_equal(deliver(streams.stream_dropoff_stats), [("B", 1, 10.0, 2.0)])


def test_completed_replay_removes_staged_copy_and_can_be_rerun(
    spark, odd_data, tmp_path
):
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    streams.stream_top_dropoffs(spark, odd_data, str(tmp_path))
    assert set(shared_dir.iterdir()) == paths_before
    rerun_df = streams.stream_top_dropoffs(spark, odd_data, str(tmp_path))
    assert_matches_sql(rerun_df, odd_data, sql.get_job_sql("stream_top_dropoffs"))


def test_replay_rejects_rewritten_single_file_table(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", trips=[trip()])
    streams.stream_dropoff_stats(spark, data_dir, str(tmp_path))
    write_inputs(tmp_path / "in", trips=[trip(), trip(2)])
    with pytest.raises(ValueError, match="moved or rewritten"):
        streams.stream_dropoff_stats(spark, data_dir, str(tmp_path))


@pytest.mark.parametrize(
    "new_name", ["trips_1", "trips_2"], ids=["in place", "under a new name"]
)
def test_replay_rejects_table_if_appended_file_was_rewritten(spark, tmp_path, new_name):
    data_dir = write_inputs(tmp_path / "in", trips=[trip()])
    file = tmp_path / "in/trips_1.parquet"
    streams.stream_dropoff_stats(spark, data_dir, str(tmp_path))
    write_table(file, "trips", [trip(2)])
    streams.stream_dropoff_stats(spark, data_dir, str(tmp_path))
    write_table(file.rename(file.with_stem(new_name)), "trips", [trip(2), trip(3)])
    with pytest.raises(ValueError, match="trips_1.parquet was moved or rewritten"):
        streams.stream_dropoff_stats(spark, data_dir, str(tmp_path))


def test_streams_multi_file_table_in_place(spark, tmp_path):
    def write_partition(day):
        file = tmp_path / f"trips.parquet/pickup_date=2015-01-{day}/0.parquet"
        write_table(file, "trips", [trip(time=f"2015-01-{day} 08:00")])

    def run_activity_stream():
        activity_df = streams.stream_taxi_activity(spark, str(tmp_path), str(tmp_path))
        return activity_df.select("number_of_trips", "active_days")

    write_table(tmp_path / "erased_taxis.parquet", "erased_taxis", [])
    for day in range(20, 26):
        write_partition(day)
    assert_rows_equal(run_activity_stream(), [(6, 6)])
    assert len(list_committed_batches(tmp_path)) == 3
    write_partition(26)
    assert_rows_equal(run_activity_stream(), [(7, 7)])


@pytest.mark.parametrize(
    "name, state",
    [("stream_taxi_activity", "table"), ("stream_erasure_requests", "ledger")],
)
def test_single_trip_does_not_rewrite_rows_of_other_taxis(
    deliver, tmp_path, name, state
):
    deliver(discover_jobs()[name], trips=[trip(taxi) for taxi in range(1000)])
    (state_dir,) = tmp_path.glob(f"live/*/{state}")
    before = set(data_files(state_dir))
    result_df = deliver(discover_jobs()[name], trips=[trip(5)])
    assert [
        row["taxi_id"] for row in read_parquet_rows(set(data_files(state_dir)) ^ before)
    ] == [5]
    assert sum(row.number_of_trips for row in result_df.collect()) == 1001


def test_batch_reads_only_matching_date_partitions(deliver, tmp_path):
    first, middle, last = (trip(time=f"2015-01-{day} 08:00") for day in (20, 21, 22))
    deliver(streams.stream_distinct_trips, trips=[first, middle, last])
    (file,) = data_files(tmp_path / "live/distinct_trips/table/pickup_date=2015-01-21")
    original_bytes = file.read_bytes()
    # Corrupt the file so that the test fails if this partition is read.
    file.write_bytes(bytes(len(original_bytes)))
    result_df = deliver(
        streams.stream_distinct_trips, trips=[first, last, last | {"taxi_id": 2}]
    )
    file.write_bytes(original_bytes)
    assert result_df.count() == 4


def test_deduplication_looks_up_only_trips_in_existing_partitions(deliver, monkeypatch):
    original_unseen_trips = comparison.unseen_trips
    lookup_counts = []

    def record_lookup_count(batch_df, existing_df, sizes):
        lookup_counts.append(sum(sizes.values()))
        return original_unseen_trips(batch_df, existing_df, sizes)

    monkeypatch.setattr(comparison, "unseen_trips", record_lookup_count)
    deliver(streams.stream_distinct_trips, trips=[trip(1), trip(2)])
    next_day_trips = [trip(taxi, "2015-01-21 08:00") for taxi in (1, 1, 2)]
    assert (
        deliver(streams.stream_distinct_trips, trips=[trip(1), *next_day_trips]).count()
        == 4
    )
    assert lookup_counts == [0, 1]


@pytest.mark.parametrize(
    "limit", [0, 400, 10_000], ids=["no hour", "one hour", "all hours"]
)
def test_deduplicates_rows_with_nulls_at_any_broadcast_limit(deliver, configure, limit):
    configure(joins.BROADCAST_LIMIT_SETTING, str(limit))
    off_peak = [trip(None, "2015-01-20 03:00", fare=None, start=None, end=None)]
    peak = [
        trip(1),
        trip(None),
        trip(2, fare=None),
        trip(3, start=""),
        trip(4, time=None),
    ]
    new_trips = [
        trip(5, "2015-01-20 03:00"),
        trip(6),
        trip(None, "2015-01-21 03:00", fare=7.0),
    ]
    deliver(streams.stream_distinct_trips, trips=(off_peak + peak) * 2)
    deliver(streams.stream_distinct_trips, trips=[])
    result_df = deliver(
        streams.stream_distinct_trips, trips=(off_peak + peak + new_trips) * 2
    )
    assert_rows_equal(
        result_df.select("taxi_id", "fare_amount"),
        [
            (None, None),
            (2, None),
            (None, 7.0),
            *((taxi, 10.0) for taxi in (None, 1, 3, 5, 6)),
        ],
    )


@pytest.mark.parametrize("is_stopped", [False, True], ids=["at once", "after a stop"])
def test_erasure_removes_taxi_fares_from_all_files(deliver, tmp_path, is_stopped):
    job = streams.stream_erasure_requests
    for fare in (4.0, 6.0):
        deliver(job, trips=[trip(taxi, fare=fare * taxi) for taxi in (1, 2)])
    if is_stopped:
        with stopped_at(LayeredTable, "blank_folded", call=2):
            deliver(job, erased_taxis=[1])
    assert_rows_equal(
        deliver(job) if is_stopped else deliver(job, erased_taxis=[1]), [(2, 10.0, 2)]
    )
    stored_rows = read_parquet_rows(data_files(tmp_path / "live"))
    assert [row["fare_sum"] for row in stored_rows if row.get("taxi_id") == 1] == [None]


def test_orphaned_ledger_staging_file_is_logged_and_ignored(deliver, tmp_path, caplog):
    # Simulate a staging file left behind by a killed process.
    orphaned_file = (
        tmp_path / "live/fares_with_erasure/ledger/.spark-staging-1/part.parquet"
    )
    write_table(orphaned_file, "trips", [trip(1)])
    assert_rows_equal(
        deliver(streams.stream_erasure_requests, trips=[trip(2)]), [(2, 10.0, 1)]
    )
    assert ".spark-staging-1/part.parquet is left from a killed run" in caplog.text


def test_erasure_fails_until_orphaned_staging_file_is_removed(deliver, tmp_path):
    job = streams.stream_erasure_requests
    # Simulate a staging file left behind by a killed process.
    orphaned_file = (
        tmp_path / "live/fares_with_erasure/ledger/.spark-staging-1/part.parquet"
    )
    write_table(orphaned_file, "trips", [trip(1)])
    with pytest.raises(Exception, match="part.parquet is left from a killed run"):
        deliver(job, trips=[trip(1), trip(2)], erased_taxis=[1])
    orphaned_file.unlink()
    assert_rows_equal(deliver(job), [(2, 10.0, 1)])


def test_erasure_retracts_existing_trips_and_excludes_future_trips(deliver):
    job = streams.stream_erasure_requests
    initial_df = deliver(
        job, trips=[trip(1, fare=4.0), trip(None, fare=8.0), trip(1, miles=9.0)]
    )
    assert_rows_equal(initial_df, [(2, 6.0, 2), (9, 10.0, 1)])
    assert_rows_equal(deliver(job, erased_taxis=[1, 1, None]), [(2, 8.0, 1)])
    assert_rows_equal(deliver(job, trips=[trip(1), trip(2)]), [(2, 9.0, 2)])


def test_late_arriving_trip_does_not_overwrite_last_dropoff_cell(deliver):
    deliver(streams.stream_taxi_activity, trips=[trip(time="2015-01-25 08:00", end=1)])
    result_df = deliver(
        streams.stream_taxi_activity, trips=[trip(time="2015-01-20 08:00", end=4)]
    )
    assert_rows_equal(
        result_df.select("number_of_trips", "last_dropoff_cell"), [(2, cell(1))]
    )


def test_rejects_table_that_does_not_match_checkpoint(spark, deliver, tmp_path):
    deliver(streams.stream_dropoff_stats, trips=[trip()])
    table = SnapshotTable(spark, f"{tmp_path}/live/dropoff_stats/table")
    table.commit(table.read(), batch_id=5)
    with pytest.raises(Exception, match="don't belong together"):
        deliver(streams.stream_dropoff_stats, trips=[trip()])
