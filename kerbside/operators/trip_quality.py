"""Data quality checks for trips, and the impact of invalid records on the reports."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.cells import normalize_cell_key
from kerbside.operators import cleaning, geocoding
from kerbside.operators.lookup_quality import count_lookup_rows_by_cell
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import (
    CORE_COLUMNS,
    DROPOFF_CELL,
    PICKUP_CELL,
    PICKUP_TIME,
)


def profile_columns(df: DataFrame, columns: Sequence[str] = CORE_COLUMNS) -> DataFrame:
    """Return exact row, null and distinct counts for each column.

    Columnar files let each column be scanned and aggregated separately, which reads the same bytes
    as one wide scan but hashes and shuffles far narrower rows.
    """

    def profile_column(col_name: str) -> DataFrame:
        value_counts = df.groupBy(F.col(col_name).alias("value")).agg(
            F.expr("count(*) AS copies")
        )
        return value_counts.agg(
            F.lit(col_name).alias("column_name"),
            F.expr("coalesce(sum(copies), 0) AS row_count"),
            F.expr(
                "coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS null_count"
            ),
            F.expr("count(value) AS distinct_count"),
        )

    return reduce(DataFrame.unionByName, map(profile_column, columns))


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return duplicated trips with their count and their first and last arrival times."""
    return (
        trips.groupBy(*CORE_COLUMNS)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
        .filter("copies > 1")
    )


def compute_arrival_delays(cleaned_trips: DataFrame) -> DataFrame:
    """Count each pickup date's trips by arrival delay in calendar days, with the latest arrival.

    A report run the next morning sees only ``same_day``. Trips whose arrival time is null or
    before their pickup date are counted as ``unknown``.
    """
    pickup_date = F.to_date(PICKUP_TIME)
    delays = cleaned_trips.withColumn(
        "days", F.datediff(F.to_date("received_at"), pickup_date)
    )
    return delays.groupBy(pickup_date.alias("pickup_date")).agg(
        F.expr("count(*) AS number_of_trips"),
        F.expr("count_if(days = 0) AS same_day"),
        F.expr("count_if(days = 1) AS next_day"),
        F.expr("count_if(days BETWEEN 2 AND 7) AS within_week"),
        F.expr("count_if(days > 7) AS later"),
        F.expr("count_if(days IS NULL OR days < 0) AS unknown"),
        F.expr("max(received_at) AS last_received"),
    )


def cleaning_funnel(
    trips: DataFrame,
    erased_taxis: DataFrame,
    zone_cells: DataFrame,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the rows remaining after each cleaning and geocoding stage in a single scan.

    The zone join fans out on cells with duplicate lookup rows, which shows up as a negative
    ``rows_removed``.
    """
    filters = {
        "read": F.lit(True),
        "in_range": cleaning.is_in_period(rules),
        "positive_distance": cleaning.has_distance(),
        "not_erased": F.expr("NOT is_erased"),
        "within_cap": cleaning.is_within_cap(rules),
    }
    cumulative_filters = dict(zip(filters, accumulate(filters.values(), and_)))
    rows_per_trip = {
        "zones_attached": "coalesce(pickup_listed_rows, 1) * coalesce(dropoff_listed_rows, 1)",
        "geocoded": "pickup_complete_rows * dropoff_complete_rows",
    }
    count_exprs = {
        stage: F.count_if(cond) for stage, cond in cumulative_filters.items()
    } | {
        stage: F.zeroifnull(
            F.sum(F.when(cumulative_filters["within_cap"], F.expr(fanout_sql)))
        )
        for stage, fanout_sql in rows_per_trip.items()
    }
    flagged = cleaning.flag_erased(trips, erased_taxis)
    totals = geocoding.join_both_ends(
        flagged, count_lookup_rows_by_cell(zone_cells), "left"
    ).agg(F.array(*count_exprs.values()).alias("counts"))
    return totals.select("counts", F.posexplode(F.lit(list(count_exprs)))).selectExpr(
        "pos + 1 AS stage_no",
        "col AS stage",
        "counts[pos] AS rows_left",
        "counts[greatest(pos - 1, 0)] - counts[pos] AS rows_removed",
    )


def find_rejected_trips(
    trips: DataFrame,
    erased_taxis: DataFrame,
    zone_cells: DataFrame,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Return trips excluded from the zone reports, with the first failed rule as ``reason``.

    Trips of erased taxis are omitted because they must not be stored anywhere.
    """
    retained = cleaning.drop_erased(trips, erased_taxis)
    checks = {
        "time_range": cleaning.is_in_period(rules),
        "no_distance": cleaning.has_distance(),
        "over_cap": cleaning.is_within_cap(rules),
        "pickup_cell": F.expr("pickup_complete_rows > 0"),
        "dropoff_cell": F.expr("dropoff_complete_rows > 0"),
    }
    failure_reasons = (
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    )
    return (
        geocoding.join_both_ends(
            retained, count_lookup_rows_by_cell(zone_cells), "left"
        )
        .select(*CORE_COLUMNS, F.coalesce(*failure_reasons).alias("reason"))
        .filter("reason IS NOT NULL")
    )


def corrected_pickups(capped_trips: DataFrame, zone_cells: DataFrame) -> DataFrame:
    """Compare reported pickups per zone with the counts after correcting fixable data issues.

    Cell keys are normalized, trips are deduplicated, and a cell with multiple lookup rows is
    assigned to its alphabetically first zone.
    """
    normalized_keys = {
        name: normalize_cell_key(name) for name in (PICKUP_CELL, DROPOFF_CELL)
    }
    is_normalized = reduce(
        and_, (F.col(name) == key for name, key in normalized_keys.items())
    )
    deduplicated_trips = (
        capped_trips.withColumns({"is_spelt_right": is_normalized, **normalized_keys})
        .groupBy(*CORE_COLUMNS)
        .agg(F.expr("count_if(is_spelt_right) AS reported_copies"))
    )
    geocodable_cells = count_lookup_rows_by_cell(zone_cells).filter("complete_rows > 0")
    pickups_by_cell = (
        geocoding.join_end(deduplicated_trips, geocodable_cells, "dropoff", "inner")
        .groupBy(F.col(PICKUP_CELL).alias("cell"))
        .agg(
            F.expr("sum(reported_copies * dropoff_complete_rows) AS reported"),
            F.expr("count(*) AS corrected"),
        )
    )
    is_first = F.row_number().over(Window.partitionBy("cell").orderBy("zone")) == 1
    lookup_rows = geocoding.get_complete_lookup_rows(zone_cells).withColumn(
        "is_first", is_first
    )
    return (
        pickups_by_cell.join(lookup_rows, "cell")
        .filter("reported > 0 OR is_first")
        .groupBy("zone")
        .agg(
            F.expr("sum(reported) AS reported_pickups"),
            F.expr("sum(if(is_first, corrected, 0)) AS corrected_pickups"),
        )
        .selectExpr("*", "reported_pickups - corrected_pickups AS overcount")
    )
