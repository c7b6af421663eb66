"""The fare-by-distance report, updated incrementally from trip and erasure request streams.

A ledger next to the report stores partial aggregates per taxi and distance bin, so trips are never
reread. Trips only append to the ledger. An erasure request rewrites the one bucket containing its
taxi, dropping that taxi's aggregates, and remains as a tombstone to block later ones.

The report stores totals per bucket. Totals for a rewritten bucket are recomputed, since subtraction
would leave traces of the erased fares as floating-point rounding error.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside import filesystem
from kerbside.operators import cleaning, insights, tallies
from kerbside.sinks.layered import LayeredTable
from kerbside.sinks.snapshots import SnapshotTable
from kerbside.streaming.live_table import (
    StreamingTable,
    cached,
    create_checkpointed_writer,
    is_batch_pending,
    create_empty_batch,
)

log = logging.getLogger(__name__)

LEDGER_BUCKETS = 16

_LEDGER_KEYS = ("taxi_id", "is_request", "distance_bin")


def fares_with_erasure(
    trips: DataFrame,
    requests: DataFrame,
    folder: str,
    num_buckets: int = LEDGER_BUCKETS,
) -> StreamingTable:
    """Build the report. ``num_buckets`` is fixed by the first batch; more make erasure cheaper."""
    spark = trips.sparkSession
    report_path = f"{folder}/table"
    events = trips.selectExpr(
        "taxi_id", "trip_distance", "fare_amount", "false AS is_request"
    )
    events = events.unionByName(
        requests.filter("taxi_id IS NOT NULL").selectExpr(
            "taxi_id", "true AS is_request"
        ),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(tallies.aggregate_trips(batch_df, *_LEDGER_KEYS)) as entries:
            path = f"{folder}/ledger"
            ledger = LayeredTable(
                spark,
                path,
                entries.schema,
                _merge_ledger_entries,
                "taxi_id",
                num_buckets,
            )
            _apply_batch(entries, batch_id, ledger, SnapshotTable(spark, report_path))

    def read() -> DataFrame:
        report = SnapshotTable(spark, report_path)
        if not report.exists():
            return insights.fare_by_distance_bin(create_empty_batch(trips))
        return report.read().drop("by_bucket")

    return StreamingTable(
        create_checkpointed_writer(events, folder).foreachBatch(process_batch), read
    )


def _apply_batch(
    shares: DataFrame, batch_id: int, ledger: LayeredTable, report: SnapshotTable
) -> None:
    """Apply a micro-batch idempotently, first to the ledger and then to the report."""
    has_request_by_bucket = dict(
        shares.groupBy(ledger.bucket()).agg(F.bool_or("is_request")).collect()
    )
    rewritten_buckets = [
        bucket for bucket, has_request in has_request_by_bucket.items() if has_request
    ]
    is_rewritten = ledger.bucket().isin(rewritten_buckets)
    tombstones = ledger.layers(
        has_request_by_bucket.keys() - set(rewritten_buckets)
    ).filter("is_request")
    new_entries = cleaning.drop_erased(shares.filter(~is_rewritten), tombstones)

    ledger.blank_folded()
    if is_batch_pending(ledger, batch_id):
        ledger.add(
            new_entries.unionByName(shares.filter(is_rewritten)),
            rewritten_buckets,
            batch_id=batch_id,
        )
    if is_batch_pending(report, batch_id):
        changed_entries = new_entries.unionByName(
            ledger.layers(rewritten_buckets).filter("NOT is_request")
        )
        totals = changed_entries.select(
            "distance_bin", ledger.bucket().alias("bucket"), *tallies.MEASURES
        )
        if report.exists():
            existing_totals = report.read().selectExpr(
                "trip_distance AS distance_bin", "inline(by_bucket)"
            )
            totals = totals.unionByName(
                existing_totals.filter(~F.col("bucket").isin(rewritten_buckets))
            )
        report.commit(
            _build_report(tallies.aggregate_trips(totals, "distance_bin", "bucket")),
            batch_id=batch_id,
        )
    _check_orphan_files(ledger, has_requests=bool(rewritten_buckets))


def _check_orphan_files(ledger: LayeredTable, has_requests: bool) -> None:
    """Warn about orphan files, or fail if the batch has requests, as erasure would be incomplete."""
    for file in filesystem.list_data_files(ledger.spark, f"{ledger.path}/[._]*"):
        message = (
            f"{file} is left from a killed run and may hold erased fares; remove it"
        )
        if has_requests:
            raise RuntimeError(message)
        log.warning(message)


def _merge_ledger_entries(shares: DataFrame) -> DataFrame:
    is_erased = F.bool_or("is_request").over(Window.partitionBy("taxi_id"))
    # A taxi has at most one row per bin and layer; the aggregation and window share one shuffle.
    merged_df = tallies.aggregate_trips(shares.repartition("taxi_id"), *_LEDGER_KEYS)
    flagged_df = merged_df.withColumn("is_erased", is_erased)
    return flagged_df.filter("is_request OR NOT is_erased").drop("is_erased")


def _build_report(totals: DataFrame) -> DataFrame:
    return totals.groupBy(F.col("distance_bin").alias("trip_distance")).agg(
        tallies.average_fare(totals).alias("average_total_fare"),
        tallies.trip_count(totals).alias("number_of_trips"),
        F.collect_list(F.struct("bucket", *tallies.MEASURES)).alias("by_bucket"),
    )
