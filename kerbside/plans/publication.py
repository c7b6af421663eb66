"""Jobs that publish restated reports for a closed period and anonymized open data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbside import filesystem
from kerbside.operators import (
    cleaning,
    comparison,
    erasure,
    insights,
    privacy,
    zone_revisions,
)
from kerbside.plans import report_job
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sinks import files
from kerbside.sources import csv_inputs
from kerbside.sources.schemas import CORE_COLUMNS
from kerbside.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)


def restate_published_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the seven reports, overwrite them with a restated version, and compare the two.

    The restatement replaces redelivered dates, adds the legacy export, applies the new erasure
    requests and uses the revised lookup. Both versions are read back from the published files,
    and no input is modified.
    """
    inputs = TripInputs(spark, data_dir, rules)
    output_dir = resolve_output_folder(spark, output_dir)
    original = checkpoint(
        report_job.trip_insights_job(spark, data_dir, output_dir, rules)
    )

    first_delivery, redelivery, legacy_export = (
        trips.select(*CORE_COLUMNS)
        for trips in inputs.tables("trips", "resent_trips", "text_time_trips")
    )
    trips = comparison.overwrite_redelivered_dates(first_delivery, redelivery).union(
        cleaning.parse_pickup_times(legacy_export)
    )
    requests = csv_inputs.parse_erasure_lines(inputs.erasure_file_lines)
    erased_taxis = checkpoint(
        erasure.build_erasure_entries(inputs.erased_taxis, requests).select("taxi_id")
    )
    revisions = csv_inputs.parse_zone_lines(inputs.zone_file_lines)
    zone_cells = checkpoint(
        zone_revisions.apply_revisions(inputs.zone_cells, revisions)
    )

    cleaned_trips = cleaning.clean(trips, erased_taxis, rules)
    report_job.publish(
        insights.build_all_reports(cleaned_trips, zone_cells, rules), output_dir
    )
    report_job.report_repeated_cells(zone_cells, output_dir)
    restated = report_job.read_published_reports(spark, output_dir)
    return comparison.compare_snapshots(
        original, restated, ["report", "label", "dropoff_zone"]
    )


def anonymous_flow_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
    min_taxis: int = privacy.MIN_TAXIS,
) -> DataFrame:
    """Publish trip flows for external use, generalizing or suppressing those with too few taxis.

    The suppressed trip count is logged and written to ``withheld_flows.json`` next to the table.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    trips = TripInputs(spark, data_dir, rules).reportable()
    flows, suppressed_count = privacy.anonymize_flows(trips, min_taxis)
    published_flows = files.publish_table(flows, f"{output_dir}/flow_release")
    filesystem.write_json(
        spark, f"{output_dir}/withheld_flows.json", {"trips": suppressed_count}
    )
    log.info("%d trips are withheld from the release", suppressed_count)
    return published_flows
