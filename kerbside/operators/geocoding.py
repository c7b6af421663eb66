"""Enrich trips with pickup and dropoff zones and boroughs.

A trip's cell string must match the lookup key exactly. Duplicate cells in the lookup fan a trip
out to one row per match; ``operators.lookup_quality`` detects these duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.cells import to_cell_key
from kerbside.operators import cleaning
from kerbside.operators.joins import join_lookup
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import PICKUP_TIME

TRIP_ENDS = ("pickup", "dropoff")
PLACE_COLUMNS = ("pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")

# Columns stored for a geocoded trip. The taxi ID and exact cells are excluded.
GEOCODED_COLUMNS = (
    "pickup_zone",
    "pickup_borough",
    "dropoff_zone",
    "fare_amount",
    "trip_distance",
    "dropoff_borough",
    PICKUP_TIME,
)

IS_COMPLETE_LOOKUP_ROW = "zone IS NOT NULL AND borough IS NOT NULL"


def normalize_lookup(zone_cells: DataFrame) -> DataFrame:
    """Project the lookup to ``cell`` (the join key for trips), ``zone`` and ``borough``."""
    return zone_cells.select(to_cell_key("h3_index").alias("cell"), "zone", "borough")


def get_complete_lookup_rows(zone_cells: DataFrame) -> DataFrame:
    """Return the normalized lookup rows that have both a zone and a borough."""
    return normalize_lookup(zone_cells).filter(IS_COMPLETE_LOOKUP_ROW)


def resolve_zone_per_cell(zone_cells: DataFrame) -> DataFrame:
    """Return one non-null ``zone`` per ``cell``, taking the first alphabetically on conflict."""
    cells_with_zone = normalize_lookup(zone_cells).filter("zone IS NOT NULL")
    return cells_with_zone.groupBy("cell").agg(F.min("zone").alias("zone"))


def assign_place_ids(zone_cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split complete lookup rows into ``(cell, place)`` and ``(place, zone, borough)`` tables.

    The place ID is a 64-bit hash of the zone and borough. On a hash collision, evaluating the
    second table raises an error instead of silently merging two places.
    """
    lookup_with_ids = get_complete_lookup_rows(zone_cells).selectExpr(
        "*", "xxhash64(zone, borough) AS place"
    )
    min_names = "min(struct(zone, borough))"
    max_names = "max(struct(zone, borough))"
    validated_names = f"if({min_names} = {max_names}, {min_names}, raise_error('two places have the same hash'))"
    place_names = lookup_with_ids.groupBy("place").agg(
        F.expr(f"{validated_names} AS names")
    )
    return lookup_with_ids.select("cell", "place"), place_names.select(
        "place", "names.*"
    )


def join_end(
    trips: DataFrame,
    lookup: DataFrame,
    end: str,
    how: str,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a lookup keyed by ``cell`` to one trip end, prefixing its other columns with ``end``."""
    if end not in TRIP_ENDS:
        raise ValueError(f"a trip end is one of {TRIP_ENDS}, not {end!r}")
    join_key = f"{end}_h3_index"
    prefixed_lookup = lookup.toDF(
        *(join_key if c == "cell" else f"{end}_{c}" for c in lookup.columns)
    )
    return join_lookup(trips, prefixed_lookup, join_key, how, lookup_rows=lookup_rows)


def join_both_ends(
    trips: DataFrame, lookup: DataFrame, how: str, lookup_rows: int | None = None
) -> DataFrame:
    """Apply ``join_end`` to the pickup and then the dropoff."""
    for end in TRIP_ENDS:
        trips = join_end(trips, lookup, end, how, lookup_rows)
    return trips


def geocode_end(trips: DataFrame, zone_cells: DataFrame, end: str) -> DataFrame:
    """Add ``<end>_zone`` and ``<end>_borough``, null for unmatched cells."""
    return join_end(trips, normalize_lookup(zone_cells), end, "left")


def geocode(trips: DataFrame, zone_cells: DataFrame) -> DataFrame:
    """Add zone and borough at both ends, null for unmatched cells. No trips are dropped."""
    return join_both_ends(trips, normalize_lookup(zone_cells), "left")


def filter_geocoded(trips: DataFrame) -> DataFrame:
    """Keep trips that have a zone and a borough at both ends."""
    # Unlike dropna(), separate predicates let the optimizer turn the left joins into inner joins.
    return trips.filter(" AND ".join(f"{name} IS NOT NULL" for name in PLACE_COLUMNS))


def reportable_trips(
    trips: DataFrame,
    erased_taxis: DataFrame,
    zone_cells: DataFrame,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Return cleaned, capped and fully geocoded trips. ``trips`` may be a streaming DataFrame."""
    capped_trips = cleaning.filter_within_cap(
        cleaning.clean(trips, erased_taxis, rules), rules
    )
    return filter_geocoded(geocode(capped_trips, zone_cells))
