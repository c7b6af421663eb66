"""Jobs that update stored tables and reports with late-arriving trips and corrections."""

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import week_start
from kerbside.operators import cleaning, geocoding, insights, tallies, zone_revisions
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.session import run_concurrently
from kerbside.sinks import files
from kerbside.sinks.daily_table import DailyTripTable, get_partition_dates
from kerbside.sinks.snapshots import SnapshotTable
from kerbside.sources import csv_inputs
from kerbside.sources.deliveries import DeliveryLog, compute_batch_boundaries
from kerbside.sources.schemas import FILE_LINE_TYPES, PICKUP_TIME
from kerbside.workspace import checkpoint, resolve_output_folder


def incremental_trip_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    batches: int = 3,
) -> DataFrame:
    """Incrementally merge trips into a stored summary per date and zone, batched by arrival time.

    Each run reads only new trip files, and late-arriving trips update the totals for their pickup
    date. Batches that are already loaded are skipped, so rerunning resumes an interrupted load.
    If previously loaded files were modified or deleted, the summary is rebuilt, so it always
    matches a full load.
    """
    inputs = TripInputs(spark, data_dir, rules)
    output_dir = resolve_output_folder(spark, output_dir)
    summary = SnapshotTable(spark, f"{output_dir}/daily_zone_summary")
    delivery_log = DeliveryLog(spark, f"{output_dir}/delivered_files")
    delivery_log.take_in(
        inputs.table_path("trips"), compute_batch_boundaries(rules, batches)
    )

    expected_batches = {
        name
        for delivery in delivery_log.deliveries()
        for name in delivery.batch_names()
    }
    if not _get_loaded_batches(summary).keys() <= expected_batches:
        summary.commit(summary.read().limit(0))
    for delivery in delivery_log.deliveries():
        if (
            pending_batches := set(delivery.batch_names())
            - _get_loaded_batches(summary).keys()
        ):
            lookups = inputs.tables("erased_taxis", "zone_cells")
            trips = geocoding.reportable_trips(
                delivery_log.trips(delivery), *lookups, rules
            )
            # Parquet data skipping doesn't work on arrival time, so scan once for all batches.
            batched_trips = trips.withColumn("batch", delivery.batch())
            totals = checkpoint(_aggregate_by_day_and_zone(batched_trips, "batch"))
            for batch_index, name in enumerate(delivery.batch_names()):
                if name in pending_batches:
                    load_batch(
                        summary, name, totals.filter(F.col("batch") == batch_index)
                    )
    return summary.read().selectExpr(
        "pickup_date",
        "pickup_zone AS zone",
        "tallied_trips AS number_of_pickups",
        "try_divide(fare_sum, tallied_fares) AS average_total_fare",
        "received_at AS last_received",
    )


def load_batch(summary: SnapshotTable, name: str, batch_df: DataFrame) -> bool:
    """Idempotently merge a batch of geocoded trips, or their aggregates, into the daily summary.

    The batch name and trip count are committed together with the totals. Reloading a batch with a
    different count raises ``ValueError``, since skipping it would lose trips. Returns whether the
    batch was new.
    """
    totals = checkpoint(_aggregate_by_day_and_zone(batch_df))
    trip_count = totals.agg(F.zeroifnull(tallies.trip_count(totals))).first()[0]
    loaded_batches = _get_loaded_batches(summary)
    if name in loaded_batches:
        if loaded_batches[name] != trip_count:
            raise ValueError(
                f"{name} was loaded with {loaded_batches[name]} trips and now has {trip_count}"
            )
        return False
    merged = _aggregate_by_day_and_zone(summary.with_rows(totals))
    summary.commit(merged, loaded_batches=loaded_batches | {name: trip_count})
    return True


def _get_loaded_batches(summary: SnapshotTable) -> dict[str, int]:
    return summary.notes.get("loaded_batches", {})


def _aggregate_by_day_and_zone(df: DataFrame, *extra_keys: str) -> DataFrame:
    return tallies.group_by(df, "pickup_date", "pickup_zone", *extra_keys).agg(
        *tallies.get_measure_exprs(df), F.expr("max(received_at) AS received_at")
    )


def replace_resent_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the redelivered date partitions of the stored trip table.

    The table is created from the first delivery if it doesn't exist yet. Other partitions aren't
    rewritten, and erased taxis are excluded from both deliveries. Returns totals per stored date.
    """
    inputs = TripInputs(spark, data_dir)
    table = DailyTripTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/delivered_trips"
    )
    if not table.exists():
        table.create(inputs.retained().withColumn("delivery", F.lit("first")))
    resent = inputs.resent_trips.filter(f"{PICKUP_TIME} IS NOT NULL")
    retained = cleaning.drop_erased(resent, inputs.erased_taxis)
    table.replace_days(
        get_partition_dates(resent), retained.withColumn("delivery", F.lit("resent"))
    )
    return (
        table.read()
        .groupBy("pickup_date", "delivery")
        .agg(
            F.expr("count(*) AS number_of_trips"),
            F.expr("sum(fare_amount) AS fare_total"),
        )
    )


def backfill_weekly_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    week: date | None = None,
) -> DataFrame:
    """Publish the dropoff statistics per borough, partitioned by calendar week.

    The reporting period in ``rules`` is ignored. If ``week`` is given, only the week containing
    that date is computed and only its partition is overwritten. Returns all published weeks.
    """
    inputs = TripInputs(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/weekly_borough_reports"

    def build_weekly_report(trips: DataFrame) -> DataFrame:
        capped_trips = cleaning.filter_within_cap(
            cleaning.filter_positive_distance(trips), rules
        )
        retained = cleaning.drop_erased(capped_trips, inputs.erased_taxis)
        geocoded = geocoding.filter_geocoded(
            geocoding.geocode(retained, inputs.zone_cells)
        )
        trips_with_week = geocoded.withColumn("week_start", week_start(PICKUP_TIME))
        return insights.dropoff_stats_by(
            trips_with_week, "borough", within=["week_start"]
        )

    if week is None:
        report = build_weekly_report(inputs.trips.filter(f"{PICKUP_TIME} IS NOT NULL"))
        files.write_partitioned_csv(report, path, "week_start")
    else:
        monday = week - timedelta(days=week.weekday())
        week_rules = replace(
            rules,
            period_start=datetime.combine(monday, time.min),
            period_end=datetime.combine(monday + timedelta(days=6), time.max),
        )
        report = build_weekly_report(
            cleaning.filter_in_period(inputs.trips, week_rules)
        )
        files.write_csv(
            report.drop("week_start"), f"{path}/week_start={monday}", single_file=True
        )
    return files.read_report(spark, path, report.schema).select(*report.columns)


def zone_lookup_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revision files into the stored zone lookup, and quarantine their invalid lines.

    The stored lookup is initialized from the input lookup if it doesn't exist yet. Returns its
    rows, each marked as kept, replaced or added.
    """
    inputs, output_dir = TripInputs(spark, data_dir), resolve_output_folder(
        spark, output_dir
    )
    revisions = csv_inputs.parse_zone_lines(inputs.zone_file_lines)
    invalid = revisions.filter(f"NOT ({zone_revisions.IS_VALID_LINE})").select(
        *FILE_LINE_TYPES
    )
    lookup_table = SnapshotTable(spark, f"{output_dir}/zone_lookup")
    current_lookup = lookup_table.read() if lookup_table.exists() else inputs.zone_cells
    run_concurrently(
        spark,
        lambda: lookup_table.commit(
            zone_revisions.apply_revisions(current_lookup, revisions)
        ),
        lambda: SnapshotTable(spark, f"{output_dir}/quarantine/zone_lines").add_new(
            invalid
        ),
    )
    return lookup_table.read()


def zone_revision_impact(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Preview how the revision files would change each zone's pickups, before applying them."""
    inputs = TripInputs(spark, data_dir, rules)
    revisions = csv_inputs.parse_zone_lines(inputs.zone_file_lines)
    revised_lookup = zone_revisions.apply_revisions(inputs.zone_cells, revisions)
    return zone_revisions.compare_pickup_counts(
        inputs.capped(), inputs.zone_cells, revised_lookup
    )
