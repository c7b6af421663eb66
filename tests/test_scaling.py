"""Tests for physical plan shape and for large-input code paths, forced on small inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbside import workspace
from kerbside.operators import (
    cell_graph,
    cleaning,
    comparison,
    fleet,
    insights,
    joins,
    sketches,
)
from kerbside.plans.catalog import discover_jobs
from kerbside.plans.inputs import TripInputs
from kerbside.sinks.daily_table import DailyTripTable
from kerbside.sources.schemas import CORE_COLUMNS, PICKUP_TIME
from tests.support import (
    assert_rows_equal,
    cell,
    data_files,
    trip,
    write_inputs,
    write_table,
)


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's physical plan as a string."""

    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "trip_insights_job",
        "geocode_trip_ends",
        "cleaning_funnel",
        "erasure_audit",
        "fare_outlier_trips",
        "cell_catchments",
        "shortest_distance_from_hub",
        "stream_geocoded_trips",
        "stream_distinct_trips",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(spark, odd_data, configure, job):
    expected = discover_jobs()[job](spark, odd_data).collect()
    configure(joins.BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_rows_equal(discover_jobs()[job](spark, odd_data), expected)


def test_large_lookup_that_compresses_well_is_not_broadcast(
    spark, tmp_path, configure, plan_of
):
    inputs = TripInputs(
        spark, write_inputs(tmp_path, trips=[trip()], erased_taxis=[7] * 100_000)
    )
    configure(
        joins.BROADCAST_LIMIT_SETTING,
        str(10 * joins.estimate_size_bytes(inputs.erased_taxis)),
    )
    assert "Broadcast" not in plan_of(inputs.cleaned())


@pytest.mark.parametrize(
    "value, partitions", [("id", 1), ("0", 50)], ids=["different", "copies"]
)
def test_shuffle_join_does_not_repartition_hot_key_rows(
    spark, configure, value, partitions
):
    configure(joins.BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    facts = spark.range(0, 10_000, 1, partitions).selectExpr(
        "1L AS key", f"{value} AS value"
    )
    joined = joins.join_lookup(facts, spark.range(5).toDF("key"), "key")
    sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sizes == [10_000 // partitions] * partitions


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_join_matches_plain_join_on_hot_null_and_duplicate_keys(
    spark, configure, how
):
    fact_keys = [1] * 300 + [2] * 300 + [3] * 200 + [None] * 200 + list(range(4, 40))
    facts = spark.createDataFrame(list(enumerate(fact_keys)), "row long, key long")
    lookup_keys = [1, 1, None, 5, 5, 6, 99] + [3] * (joins.MIN_HOT_KEY_ROWS + 1)
    lookup = spark.createDataFrame(
        list(enumerate(lookup_keys)), "listing long, key long"
    )
    expected = facts.join(lookup, "key", how)
    configure(joins.BROADCAST_LIMIT_SETTING, "0")
    actual = joins.join_lookup(facts, lookup, "key", how)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.collect())


def test_large_erasure_list_is_joined_once_after_all_filters(
    spark, tmp_path, configure, plan_of
):
    data_dir = write_inputs(tmp_path, erased_taxis=[7, 7, None])
    for file_index in range(4):
        taxis = [99999, None] * 100 + list(range(10))
        write_table(tmp_path / f"trips_{file_index}.parquet", "trips", map(trip, taxis))
    configure(joins.BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.adaptive.enabled", "false")
    capped = TripInputs(spark, data_dir).capped()

    plan = plan_of(capped)
    trip_scans = re.findall(r"PushedFilters: .*trip_distance.*", plan)
    assert trip_scans and all(
        "LessThanOrEqual(trip_distance,65.0)" in scan for scan in trip_scans
    )
    assert "Generate" not in plan
    counts = (
        capped.withColumn("task", F.spark_partition_id())
        .groupBy("taxi_id", "task")
        .count()
    )
    assert counts.agg(F.sum("count")).first()[0] == 4 * 209
    assert counts.agg(F.max("count")).first()[0] < 400


def test_existing_trips_are_scanned_once_for_sparse_and_dense_hours(
    spark, tmp_path, configure, plan_of
):
    duplicates = [trip(time="2015-01-20 03:00"), trip(1), trip(2)]
    data_dir = write_inputs(
        tmp_path, trips=duplicates, resent_trips=[*duplicates, trip(3)]
    )
    existing, batch = (
        trips.select(*CORE_COLUMNS, F.hour(PICKUP_TIME).alias("hour_no"))
        for trips in TripInputs(spark, data_dir).tables("trips", "resent_trips")
    )
    configure(joins.BROADCAST_LIMIT_SETTING, "100")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    unseen = comparison.unseen_trips(
        workspace.checkpoint(batch), existing, {3: 1, 12: 3}
    )

    plan = plan_of(unseen)
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1
    assert "BroadcastHashJoin" in plan
    assert_rows_equal(unseen.select("taxi_id"), [(3,)])


def test_approx_taxis_per_zone_sets_sketch_limit_in_unconfigured_session(
    spark, odd_data
):
    session = spark.newSession()
    session.conf.unset(sketches.SKETCHES_PER_TASK_SETTING)
    discover_jobs()["approx_taxis_per_zone"](session, odd_data)
    assert int(session.conf.get(sketches.SKETCHES_PER_TASK_SETTING)) >= 1000


@pytest.mark.parametrize("trips_per_slice", [1, 20, 100])
def test_slicing_skewed_taxi_ids_preserves_previous_trip_links(
    spark, odd_data, trips_per_slice
):
    trips = TripInputs(spark, odd_data).capped()
    expected = fleet.with_previous_trip(trips).collect()
    assert_rows_equal(fleet.with_previous_trip(trips, trips_per_slice), expected)


def test_trips_with_identical_timestamps_are_linked_across_slices(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, trips=[trip(start=n, end=n) for n in range(200)] * 2
    )
    linked = fleet.with_previous_trip(
        TripInputs(spark, data_dir).trips, trips_per_slice=50
    )
    assert_rows_equal(
        linked.select("previous.dropoff_h3_index", "pickup_h3_index"),
        [(cell(n), cell(n + 1)) for n in range(199)],
    )


def test_report_pushes_down_filters_and_shuffles_only_partial_aggregates(
    spark, odd_data, plan_of
):
    plan = plan_of(
        insights.count_pickups_by(TripInputs(spark, odd_data).reportable(), "zone")
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(trip_distance,65.0\)", plan)
    assert "fare_amount" not in plan
    assert "LeftOuter" not in plan
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["pickup_zone"]
    assert "partial_count" in plan


def test_unneeded_date_partitions_are_pruned(spark, tmp_path):
    trips = [trip(), trip(time="2015-02-15 00:00"), trip(time="2015-02-16 08:00")]
    table = DailyTripTable(spark, str(tmp_path / "table"))
    inputs = TripInputs(
        spark, write_inputs(tmp_path / "in", trips=trips, resent_trips=trips[:1])
    )
    table.create(inputs.trips)
    # Corrupt this partition so that any attempt to read it fails.
    data_files(tmp_path / "table/pickup_date=2015-02-16")[0].write_text("not Parquet")
    assert cleaning.filter_in_period(table.read()).count() == 2
    assert comparison.diff_redelivery(table.read(), inputs.resent_trips).isEmpty()


def test_iterations_resume_from_checkpoints_after_cache_loss(
    spark, tmp_path, monkeypatch
):
    trips = [trip(start=n, end=n + 1) for n in (1, 2, 3)]
    inputs = TripInputs(spark, write_inputs(tmp_path, trips=trips))
    graph = cell_graph.CellGraph.of(inputs.capped(), inputs.zone_cells)
    # Corrupt the source file so that any recomputation from the trips fails.
    (tmp_path / "trips.parquet").write_text("not Parquet")

    def checkpoint_and_clear_cache(df):
        checkpointed = workspace.checkpoint(df)
        spark.catalog.clearCache()
        return checkpointed

    monkeypatch.setattr(cell_graph, "checkpoint", checkpoint_and_clear_cache)
    actual = cell_graph.compute_distances_from_hub(graph).select(
        "cell", "shortest_distance"
    )
    assert_rows_equal(actual, [(cell(n + 1), 2.0 * n) for n in range(4)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_output_is_outside_temporary_shared_folder(spark):
    output_dir = workspace.resolve_output_folder(spark, None)
    assert output_dir.startswith(spark.conf.get(workspace.WAREHOUSE_SETTING))
    assert workspace.get_shared_folder(spark) not in output_dir
