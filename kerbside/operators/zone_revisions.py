"""Upsert revisions into the zone lookup and preview their impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators import geocoding
from kerbside.sources.schemas import PICKUP_CELL
from kerbside.workspace import checkpoint

IS_VALID_LINE = f"h3_index IS NOT NULL AND {geocoding.IS_COMPLETE_LOOKUP_ROW}"


def get_latest_revisions(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest valid revision for each cell. File names sort in delivery order."""
    return (
        parsed_lines.filter(IS_VALID_LINE)
        .groupBy("h3_index")
        .agg(F.expr("max(struct(file_name, line_no, zone, borough)) AS latest"))
        .select("h3_index", "latest.zone", "latest.borough")
    )


def apply_revisions(zone_cells: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Upsert one lookup row per revised cell and add a ``status``: kept, replaced or added."""
    revisions = checkpoint(get_latest_revisions(parsed_lines))
    unchanged = zone_cells.join(revisions, "h3_index", "left_anti").selectExpr(
        "h3_index", "zone", "borough", "'kept' AS status"
    )
    updated = revisions.join(zone_cells, "h3_index", "left_semi").selectExpr(
        "*", "'replaced'"
    )
    inserted = revisions.join(zone_cells, "h3_index", "left_anti").selectExpr(
        "*", "'added'"
    )
    return unchanged.union(updated).union(inserted)


def compare_pickup_counts(
    capped_trips: DataFrame, old_lookup: DataFrame, new_lookup: DataFrame
) -> DataFrame:
    """Compare the reported pickups per zone under the old and new lookups.

    Both counts come from a single scan of the trips. Each trip is weighted by the number of
    complete lookup rows for its dropoff cell, and the weights are summed per pickup cell before
    joining zone names.
    """
    old = geocoding.get_complete_lookup_rows(old_lookup).selectExpr(
        "cell", "zone", "1 AS old", "0 AS new"
    )
    new = geocoding.get_complete_lookup_rows(new_lookup).selectExpr(
        "cell", "zone", "0 AS old", "1 AS new"
    )
    lookup_rows = checkpoint(old.unionByName(new))
    rows_per_cell = lookup_rows.groupBy("cell").agg(
        F.expr("sum(old) AS old"), F.expr("sum(new) AS new")
    )
    weights = (
        geocoding.join_end(capped_trips, rows_per_cell, "dropoff", "inner")
        .groupBy(F.col(PICKUP_CELL).alias("cell"))
        .agg(
            F.expr("sum(dropoff_old) AS old_trips"),
            F.expr("sum(dropoff_new) AS new_trips"),
        )
    )
    return (
        weights.join(lookup_rows, "cell")
        .groupBy("zone")
        .agg(
            F.expr("sum(old * old_trips) AS pickups_before"),
            F.expr("sum(new * new_trips) AS pickups_after"),
        )
        .filter("pickups_before > 0 OR pickups_after > 0")
    )
