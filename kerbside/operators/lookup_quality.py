"""Data quality checks for the zone lookup, with counts of the affected pickups and dropoffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.cells import normalize_cell_key
from kerbside.operators.geocoding import IS_COMPLETE_LOOKUP_ROW, normalize_lookup
from kerbside.sources.schemas import DROPOFF_CELL, PICKUP_CELL


def count_lookup_rows_by_cell(zone_cells: DataFrame) -> DataFrame:
    """Count total rows, complete rows and distinct (zone, borough) pairs per lookup ``cell``.

    Rows with a null cell form one group.
    """
    return (
        normalize_lookup(zone_cells)
        .groupBy("cell")
        .agg(
            F.expr("count(*) AS listed_rows"),
            F.expr(f"count_if({IS_COMPLETE_LOOKUP_ROW}) AS complete_rows"),
            F.expr("count(DISTINCT zone, borough) AS places"),
        )
    )


def find_duplicate_cells(zone_cells: DataFrame) -> DataFrame:
    """The cells that are listed more than once, and so multiply the trips that touch them."""
    return count_lookup_rows_by_cell(zone_cells).filter(
        "cell IS NOT NULL AND listed_rows > 1"
    )


def count_trip_ends_by_cell(trips: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per raw ``cell`` string in ``trips``, including null."""
    trip_ends = trips.selectExpr(
        f"stack(2, {PICKUP_CELL}, true, {DROPOFF_CELL}, false) AS (cell, is_pickup)"
    )
    return trip_ends.groupBy("cell").agg(
        F.expr("count_if(is_pickup) AS pickups"),
        F.expr("count_if(NOT is_pickup) AS dropoffs"),
    )


def find_invalid_cells(zone_cells: DataFrame, trips: DataFrame) -> DataFrame:
    """Return duplicate, incomplete and null lookup cells with their count of affected trip ends."""
    invalid_cells = count_lookup_rows_by_cell(zone_cells).filter(
        "listed_rows > 1 OR complete_rows < listed_rows OR cell IS NULL"
    )
    return invalid_cells.join(
        count_trip_ends_by_cell(trips), "cell", "left"
    ).selectExpr(
        "cell AS h3_index_hex",
        "listed_rows",
        "complete_rows",
        "places",
        "coalesce(pickups + dropoffs, 0) AS trip_ends",
    )


def find_unmatched_cells(trips: DataFrame, zone_cells: DataFrame) -> DataFrame:
    """Return trip cells that match no complete lookup row, with the cause and trip end counts.

    The cause is ``missing`` (null cell), ``incomplete`` (lookup row lacks a zone or borough),
    ``misspelt`` (matches only after normalizing case or spaces) or ``unlisted`` (not in the lookup).
    """
    # Lookup keys are already normalized, so joining on the normalized cell also finds exact matches.
    lookup_counts = count_lookup_rows_by_cell(zone_cells).selectExpr(
        "cell AS tidy", "complete_rows"
    )
    cause_expr = """CASE WHEN cell IS NULL THEN 'missing'
                    WHEN complete_rows IS NULL THEN 'unlisted'
                    WHEN cell <> tidy THEN 'misspelt'
                    WHEN complete_rows = 0 THEN 'incomplete' END"""
    return (
        count_trip_ends_by_cell(trips)
        .withColumn("tidy", normalize_cell_key("cell"))
        .join(lookup_counts, "tidy", "left")
        .selectExpr("cell", f"{cause_expr} AS cause", "pickups", "dropoffs")
        .filter("cause IS NOT NULL")
    )
