"""Streaming tables that are updated incrementally as trips arrive.

Each function takes a stream cleaned by the same operators as in the batch jobs, and the folder for
the table and its checkpoint.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import filesystem
from kerbside.functions.clock import HOURS_PER_DAY, interval_literal, hour_start
from kerbside.operators import comparison, fleet, insights, tallies
from kerbside.operators.geocoding import GEOCODED_COLUMNS
from kerbside.sources.schemas import CORE_COLUMNS, DROPOFF_CELL, PICKUP_TIME
from kerbside.streaming.live_table import (
    StreamingTable,
    create_running_totals_table,
    create_append_table,
    cached,
    create_checkpointed_writer,
    create_layered_totals_table,
)

LATENESS_THRESHOLD = timedelta(hours=3)


def geocoded_trips(reportable_trips: DataFrame, folder: str) -> StreamingTable:
    """Append every cleaned and geocoded trip to a table."""
    return create_append_table(reportable_trips.select(*GEOCODED_COLUMNS), folder)


def distinct_trips(cleaned_trips: DataFrame, folder: str) -> StreamingTable:
    """Deduplicate trips, keeping the first occurrence no matter how late duplicates arrive.

    The table is partitioned by pickup date, and a micro-batch reads only the dates it contains. It
    overwrites its own subpartition under each date, so replaying a batch is idempotent. The hour is
    also stored as a number, because Parquet data skipping doesn't work on these timestamps.
    """
    pickup_date = tallies.key(cleaned_trips, "pickup_date")
    hour_no = F.unix_date(F.to_date(PICKUP_TIME)) * HOURS_PER_DAY + F.hour(PICKUP_TIME)
    trips = cleaned_trips.select(*CORE_COLUMNS, hour_no.alias("hour_no"), pickup_date)
    spark = trips.sparkSession
    path = f"{folder}/table"
    filesystem.make_dirs(spark, path)

    def read_partitions(*partition_paths: str) -> DataFrame:
        reader = spark.read.schema(f"{trips.schema.toDDL()}, batch bigint")
        return reader.option("basePath", path).parquet(*partition_paths)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            hourly_counts = batch_df.groupBy("pickup_date", "hour_no").count().collect()
            partition_paths = {
                day: f"{path}/pickup_date={day}" for day, _, _ in hourly_counts
            }
            existing_days = {
                day
                for day in partition_paths
                if filesystem.exists(spark, partition_paths[day])
            }
            existing_df = read_partitions(
                *(partition_paths[day] for day in existing_days)
            )
            existing_df = existing_df.filter(F.col("batch") < batch_id).drop("batch")
            # Trips on a new date can't already be in the table, so skip the lookup for them.
            counts_by_hour = {
                hour: count
                for day, hour, count in hourly_counts
                if day in existing_days
            }
            (
                comparison.unseen_trips(batch_df, existing_df, counts_by_hour)
                .hint("rebalance", "pickup_date")
                .withColumn("batch", F.lit(batch_id))
                .sortWithinPartitions("pickup_date", "batch", "hour_no")
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(path, mode="overwrite", partitionBy=["pickup_date", "batch"])
            )

    writer = create_checkpointed_writer(trips, folder).foreachBatch(process_batch)
    return StreamingTable(writer, lambda: read_partitions(path).select(*CORE_COLUMNS))


def dropoff_stats(reportable_trips: DataFrame, folder: str) -> StreamingTable:
    """Maintain dropoff counts and average fare and distance per zone, with the underlying sums."""

    def merge_totals(totals: DataFrame) -> DataFrame:
        agg_exprs = [
            *insights.dropoff_stats(totals),
            *tallies.get_measure_exprs(totals),
        ]
        return totals.groupBy("zone").agg(*agg_exprs)

    return create_running_totals_table(
        reportable_trips.selectExpr(
            "dropoff_zone AS zone", "fare_amount", "trip_distance"
        ),
        folder,
        total=lambda batch_df: tallies.aggregate_trips(batch_df, "zone"),
        merge=merge_totals,
        view=lambda report: report.drop(*tallies.MEASURES),
    )


def hourly_pickups(
    reportable_trips: DataFrame, folder: str, late_after: timedelta = LATENESS_THRESHOLD
) -> StreamingTable:
    """Count pickups per zone and hour, and those received over ``late_after`` past hour start."""
    hour = hour_start(F.to_date(PICKUP_TIME), F.hour(PICKUP_TIME))
    is_late = F.expr("received_at - hour_start") > interval_literal(late_after)
    keys = ["zone", "hour_start"]
    count_columns = ["number_of_pickups", "late_pickups"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(keys)
            .agg(F.count("*"), F.count_if(is_late))
            .toDF(*keys, *count_columns)
        )

    return create_layered_totals_table(
        reportable_trips.select("pickup_zone", hour, "received_at").toDF(
            *keys, "received_at"
        ),
        folder,
        total=aggregate_batch,
        merge=lambda totals: totals.groupBy(keys)
        .sum(*count_columns)
        .toDF(*keys, *count_columns),
        view=lambda df: df,
    )


def top_dropoffs(
    reportable_trips: DataFrame, folder: str, top_n: int = insights.TOP_DROPOFFS
) -> StreamingTable:
    """Maintain the most frequent dropoff zones for each pickup zone.

    The full ranking is stored, since any zone pair may enter the ``top_n`` later.
    """
    keys = ["pickup_zone", "dropoff_zone"]

    def merge_totals(totals: DataFrame) -> DataFrame:
        merged_df = totals.groupBy(keys).agg(
            F.expr("sum(number_of_dropoffs) AS number_of_dropoffs")
        )
        return insights.rank_dropoffs(merged_df)

    return create_running_totals_table(
        reportable_trips.select(keys),
        folder,
        total=insights.trips_by_zone_pair,
        merge=merge_totals,
        view=lambda ranking: ranking.filter(F.col("rank") <= top_n),
    )


def taxi_activity(capped_trips: DataFrame, folder: str) -> StreamingTable:
    """Maintain each taxi's running totals and the dropoff location of its latest trip."""
    return create_layered_totals_table(
        capped_trips.select("taxi_id", PICKUP_TIME, DROPOFF_CELL),
        folder,
        total=fleet.activity,
        merge=fleet.merge_activity,
        view=lambda taxis: taxis.drop("active_dates"),
    )
