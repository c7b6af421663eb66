"""Batch job that publishes all seven reports, plus validation of the published output."""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import filesystem
from kerbside.config import JobConfig
from kerbside.functions.clock import days_between_inclusive
from kerbside.operators import cleaning, geocoding, insights, lookup_quality
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.session import run_concurrently
from kerbside.sinks import files
from kerbside.sources import csv_inputs
from kerbside.sources.schemas import ERASURE_TYPES, PICKUP_TIME, ZONE_CELL_TYPES
from kerbside.sources.tables import TRIP_FILE_PATTERN, read_trips
from kerbside.workspace import new_scratch_path, resolve_output_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportSpec:
    """Output folder, schema and sort order of a published report."""

    folder: str
    schema: str
    count_column: str | None
    order_by: tuple[str, ...]

    def write(self, report: DataFrame, output_dir: str) -> None:
        """Overwrite the report's folder with a single CSV file."""
        path = f"{output_dir}/{self.folder}"
        files.write_csv(report, path, single_file=True, order_by=self.order_by)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the published report."""
        return files.read_report(spark, f"{output_dir}/{self.folder}", self.schema)


_PICKUPS_SCHEMA = "zone string, number_of_pickups bigint"
_DROPOFF_STATS_SCHEMA = (
    "number_of_dropoffs bigint, average_total_fare double, average_trip_distance double"
)

REPORT_SPECS = {
    1: ReportSpec(
        "insight_1",
        "trip_distance int, average_total_fare double, number_of_trips bigint",
        "number_of_trips",
        ("trip_distance",),
    ),
    2: ReportSpec("insight_2", _PICKUPS_SCHEMA, "number_of_pickups", ("zone",)),
    3: ReportSpec("insight_3", _PICKUPS_SCHEMA, "number_of_pickups", ("zone",)),
    4: ReportSpec(
        "insight_4",
        f"zone string, {_DROPOFF_STATS_SCHEMA}",
        "number_of_dropoffs",
        ("zone",),
    ),
    5: ReportSpec(
        "insight_5",
        f"borough string, {_DROPOFF_STATS_SCHEMA}",
        "number_of_dropoffs",
        ("borough",),
    ),
    6: ReportSpec(
        "insight_6",
        "pickup_zone string, dropoff_zone string, number_of_dropoffs bigint, rank int",
        "number_of_dropoffs",
        ("pickup_zone", "rank"),
    ),
    7: ReportSpec(
        "insight_7", "hour_of_day string, average_trips double", None, ("hour_of_day",)
    ),
}

DUPLICATE_CELLS_FOLDER = "checks/repeated_zone_cells"


def run(spark: SparkSession, config_path: str | None = None) -> DataFrame:
    """Publish all seven reports using the JSON config at ``config_path``, or the defaults.

    The job is stateless and fully overwrites each report folder, so it is safe to rerun after a
    failure. Returns the result of ``read_published_reports``.
    """
    config = JobConfig.load(spark, config_path)
    publish_from_config(spark, config)
    return read_published_reports(spark, config.output_path)


def publish_from_config(
    spark: SparkSession,
    config: JobConfig,
    report_ids: Collection[int] = tuple(REPORT_SPECS),
) -> None:
    """Read the inputs specified in ``config`` and publish the reports in ``report_ids``."""
    trips = read_trips(spark, config.trips_path)
    erased_taxis = csv_inputs.read_erasure_list(spark, config.erasure_list_path)
    zone_cells = csv_inputs.read_zone_cells(
        spark, config.zones_path, config.zones_csv_options
    )

    def publish_reports() -> None:
        cleaned = cleaning.clean(trips, erased_taxis, config.rules)
        reports = insights.build_all_reports(cleaned, zone_cells, config.rules)
        publish(
            {report_id: reports[report_id] for report_id in report_ids},
            config.output_path,
        )

    check_lookup = partial(report_repeated_cells, zone_cells, config.output_path)
    run_concurrently(spark, publish_reports, check_lookup)
    log.info("published %d reports in %s", len(report_ids), config.output_path)


def publish(reports: Mapping[int, DataFrame], output_dir: str) -> None:
    """Write ``reports``, keyed by report ID, concurrently."""
    writes = [
        partial(REPORT_SPECS[n].write, report, output_dir)
        for n, report in reports.items()
    ]
    run_concurrently(next(iter(reports.values())).sparkSession, *writes)


def report_repeated_cells(zone_cells: DataFrame, output_dir: str) -> None:
    """Write out duplicate lookup cells and warn if any exist, as they inflate the zone reports."""
    path = f"{output_dir}/{DUPLICATE_CELLS_FOLDER}"
    duplicates = files.publish_report(
        lookup_quality.find_duplicate_cells(zone_cells), path, ["cell"]
    )
    if count := duplicates.count():
        log.warning(
            "%d cells are listed more than once in the zone lookup; see %s", count, path
        )


def read_published_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all seven published reports and union them into one DataFrame.

    ``label`` is a report's first column cast to string and ``trips`` is its count column. Columns
    missing from a report are null.
    """

    def read_labelled(report_id: int, spec: ReportSpec) -> DataFrame:
        return spec.read(spark, output_dir).selectExpr(
            f"{report_id} AS report",
            f"string({spec.order_by[0]}) AS label",
            f"{spec.count_column or 'NULL'} AS trips",
            "*",
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union, (read_labelled(*entry) for entry in REPORT_SPECS.items())
    ).select(
        "report",
        "label",
        "dropoff_zone",
        "rank",
        "trips",
        "average_total_fare",
        "average_trip_distance",
        "average_trips",
    )


def build_report_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the CSV file count, header, row count and trip total for each report folder."""
    folders = [f"{output_dir}/{spec.folder}" for spec in REPORT_SPECS.values()]
    file_stats = (
        spark.read.text(folders, wholetext=True, pathGlobFilter="*.csv")
        .groupBy(F.expr("split_part(_metadata.file_path, '/', -2) AS folder"))
        .agg(
            F.expr("int(count(*)) AS data_files"),
            F.min(F.substring_index("value", "\n", 1)).alias("header"),
        )
    )
    row_stats = (
        read_published_reports(spark, output_dir)
        .groupBy(F.expr("concat('insight_', report) AS folder"))
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(trips) AS trips"))
    )
    return file_stats.join(row_stats, "folder", "left").fillna(0, ["row_count"])


def reconcile_trip_counts(
    published: DataFrame, cleaned: DataFrame, zone_cells: DataFrame, rules: TripRules
) -> DataFrame:
    """Reconcile the trip counts from ``read_published_reports`` against the inputs.

    Expected totals are computed independently of the code that builds the reports. Report 6
    lists only the top destinations, so it has no total to check.
    """
    joined = geocoding.join_both_ends(
        cleaned, lookup_quality.count_lookup_rows_by_cell(zone_cells), "left"
    )
    fanout = F.when(
        cleaning.is_within_cap(rules),
        F.expr("pickup_complete_rows * dropoff_complete_rows"),
    )
    pickup_date = F.when(fanout > 0, F.to_date(PICKUP_TIME))
    expected = joined.agg(
        F.expr("count(*) AS cleaned"),
        F.sum(fanout).alias("geocoded"),
        days_between_inclusive(F.min(pickup_date), F.max(pickup_date)).alias("days"),
    ).selectExpr("*", "explode(array(1, 2, 3, 4, 5, 7)) AS report")
    reported = published.groupBy("report").agg(
        F.expr("sum(trips) AS trips"), F.expr("sum(average_trips) AS trips_per_day")
    )
    return (
        expected.join(reported, "report", "left")
        .selectExpr(
            "report",
            "if(report = 1, cleaned, coalesce(geocoded, 0)) AS expected_trips",
            "coalesce(trips, bigint(round(trips_per_day * days)), 0) AS reported_trips",
        )
        .selectExpr("*", "expected_trips = reported_trips AS agrees")
    )


@contextmanager
def configured_from_tables(data: TripInputs, output_dir: str) -> Iterator[str]:
    """Export an input folder's erasure list and zone lookup as CSV and yield a job config path.

    The exports are deleted on exit so that no copy of the erasure list is left behind.
    """
    scratch_dir = new_scratch_path(data.spark, "job-inputs")
    config = JobConfig(
        trips_path=f"{data.path}/{TRIP_FILE_PATTERN}",
        erasure_list_path=f"{scratch_dir}/erased_taxis",
        zones_path=f"{scratch_dir}/zone_cells",
        zones_csv_options=files.VERBATIM_READ_OPTIONS,
        output_path=output_dir,
        rules=data.rules,
    )
    exports = (
        lambda: files.write_csv(
            data.erased_taxis.select(*ERASURE_TYPES), config.erasure_list_path
        ),
        lambda: files.write_csv(
            data.zone_cells.select(*ZONE_CELL_TYPES), config.zones_path
        ),
    )
    try:
        run_concurrently(data.spark, *exports)
        config.save(data.spark, f"{scratch_dir}/config.json")
        yield f"{scratch_dir}/config.json"
    finally:
        filesystem.remove_working_dir(data.spark, scratch_dir)


def trip_insights_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish all seven reports from a folder of input tables and return their rows."""
    data = TripInputs(spark, data_dir, rules)
    with configured_from_tables(
        data, resolve_output_folder(spark, output_dir)
    ) as config_path:
        return run(spark, config_path)


def reconcile_report_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    republish: bool = True,
) -> DataFrame:
    """Check that each published report's trip total matches its source data.

    With ``republish=False``, the existing reports in ``output_dir`` are checked as is, which
    detects stale output.
    """
    data = TripInputs(spark, data_dir, rules)
    output_dir = resolve_output_folder(spark, output_dir)
    cleaned = data.cleaned()
    if republish:
        publish(insights.build_all_reports(cleaned, data.zone_cells, rules), output_dir)
    return reconcile_trip_counts(
        read_published_reports(spark, output_dir), cleaned, data.zone_cells, rules
    )
