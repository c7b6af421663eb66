"""Right-to-erasure jobs that record requests, delete trips and update reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import cleaning, erasure, insights, tallies
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.session import run_concurrently
from kerbside.sinks.daily_table import DailyTripTable, get_partition_dates
from kerbside.sinks.snapshots import SnapshotTable
from kerbside.sources import csv_inputs
from kerbside.sources.parquet import literal_path
from kerbside.sources.schemas import ERASURE_TYPES, FILE_LINE_TYPES, to_ddl
from kerbside.workspace import checkpoint, resolve_output_folder


class IncompleteErasureError(RuntimeError):
    """Raised when trips of erased taxis may remain in orphan files that the job does not own."""


def erasure_audit(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """For each erased taxi, count the trips still stored and those excluded from the reports."""
    inputs = TripInputs(spark, data_dir)
    return erasure.audit_erasures(inputs.erased_taxis, inputs.trips, rules)


def erasure_list_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new erasure files into the stored list, and quarantine lines without a valid taxi id.

    Malformed requests still need to be handled, so they stay in quarantine for manual review.
    Returns every listed taxi with the file that added it and its request count.
    """
    inputs, output_dir = TripInputs(spark, data_dir), resolve_output_folder(
        spark, output_dir
    )
    requests = csv_inputs.parse_erasure_lines(inputs.erasure_file_lines)
    malformed = requests.filter("taxi_id IS NULL").select(*FILE_LINE_TYPES)
    erasure_table = SnapshotTable(spark, f"{output_dir}/erasure_list")
    run_concurrently(
        spark,
        lambda: record_erasure_requests(erasure_table, inputs.erased_taxis, requests),
        lambda: SnapshotTable(spark, f"{output_dir}/quarantine/erasure_lines").add_new(
            malformed
        ),
    )
    return erasure.summarize_erasure_requests(erasure_table.read())


def erasure_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the trips of erased taxis from the stored trip table and return row counts per date.

    The table is created from the input trips if it doesn't exist yet. The input is not modified.
    """
    inputs = TripInputs(spark, data_dir)
    table = DailyTripTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/trips_by_date"
    )
    if not table.exists():
        table.create(inputs.trips)
    return purge_erased_taxis(table, inputs.erased_taxis)


def erasure_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute the stored dropoff statistics per zone, excluding taxis in new erasure files.

    If the report doesn't exist yet, a baseline is committed before applying the new requests.
    Requests accumulate in the stored erasure list, so a taxi stays excluded after its request
    file is deleted.
    """
    inputs = TripInputs(spark, data_dir, rules)
    output_dir = resolve_output_folder(spark, output_dir)
    trips = inputs.reportable()
    requests = csv_inputs.parse_erasure_lines(inputs.erasure_file_lines)
    report = SnapshotTable(spark, f"{output_dir}/dropoff_stats")
    erasure_table = SnapshotTable(spark, f"{output_dir}/erasure_list")
    record_erasure_requests(erasure_table, inputs.erased_taxis, requests)
    flagged = cleaning.flag_erased(trips, erasure_table.read())
    totals = checkpoint(tallies.aggregate_trips(flagged, "dropoff_zone", "is_erased"))
    if not report.exists():
        stats = insights.dropoff_stats_by(totals, "zone")
        report.commit(
            stats.selectExpr("zone", "0L AS removed_dropoffs", *stats.columns[1:])
        )
    retained_stats = erasure.dropoff_stats_without_erased(totals)
    updated_stats = report.read().select("zone").join(retained_stats, "zone", "left")
    report.commit(updated_stats.fillna(0, ["removed_dropoffs", "number_of_dropoffs"]))
    return report.read()


def record_erasure_requests(
    table: SnapshotTable, erased_taxis: DataFrame, requests: DataFrame
) -> None:
    """Merge already erased taxis and parsed requests into the stored list, never removing an id."""
    entries = erasure.build_erasure_entries(erased_taxis, requests)
    table.commit(erasure.deduplicate_entries(table.with_rows(entries)))


def purge_erased_taxis(table: DailyTripTable, erased_taxis: DataFrame) -> DataFrame:
    """Delete the trips of erased taxis by rewriting the affected date partitions of ``table``.

    Returns row counts per date before and after; the latter come from rereading the table.
    Raises ``IncompleteErasureError`` if other, interrupted writes have left orphan files in the
    table that may contain erased trips.
    """
    table.recover()
    counts_before = checkpoint(
        cleaning.flag_erased(table.read(), erased_taxis)
        .groupBy("pickup_date")
        .agg(
            F.expr("count(*) AS rows_before"),
            F.expr("bool_or(is_erased) AS is_affected"),
        )
    )
    if affected_dates := get_partition_dates(counts_before.filter("is_affected")):
        table.rewrite_days(
            affected_dates,
            cleaning.drop_erased(table.read(affected_dates), erased_taxis),
        )
    _check_orphan_files_for_erased_taxis(table, erased_taxis)

    counts_after = (
        table.read()
        .groupBy(F.col("pickup_date").alias("stored_date"))
        .agg(F.expr("count(*) AS trips"), F.expr("count(DISTINCT taxi_id) AS taxis"))
    )
    return counts_before.join(
        counts_after, F.expr("pickup_date <=> stored_date"), "left"
    ).selectExpr(
        "pickup_date",
        "rows_before",
        "rows_before - coalesce(trips, 0) AS rows_removed",
        "coalesce(trips, 0) AS rows_after",
        "coalesce(taxis, 0) AS taxis_after",
    )


def _check_orphan_files_for_erased_taxis(
    table: DailyTripTable, erased_taxis: DataFrame
) -> None:
    """Raise unless every orphan file is verified to contain no erased taxis.

    Truncated files can't be read and verified, so they also fail the check.
    """
    if orphan_files := table.leftovers():
        reader = table.spark.read.schema(to_ddl(ERASURE_TYPES)).option(
            "ignoreCorruptFiles", True
        )
        taxis = reader.parquet(*map(literal_path, orphan_files)).select(
            "*", "_metadata.file_path"
        )
        by_file = cleaning.flag_erased(taxis, erased_taxis).groupBy("file_path")
        unaffected_files = by_file.agg(
            F.bool_or("is_erased").alias("is_affected")
        ).filter("NOT is_affected")
        if unaffected_files.count() < len(orphan_files):
            folders = sorted({file.rpartition("/")[0] for file in orphan_files})
            raise IncompleteErasureError(
                f"remove what stopped writes left in {', '.join(folders)}"
            )
