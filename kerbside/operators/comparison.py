"""Compare tables as multisets of rows.

Columns are matched by name, equality is null-safe, and duplicate counts matter. Both sides go
through a single aggregation, so partial aggregation collapses duplicates before the shuffle.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.expressions import isin_integers
from kerbside.operators import tallies
from kerbside.operators.joins import max_broadcast_rows
from kerbside.sources.schemas import PICKUP_TIME, SchemaError


def count_copies(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Count each distinct row's occurrences in both tables, as ``<side>_copies`` columns."""
    mismatched_columns = sorted(set(left.columns) ^ set(right.columns))
    if mismatched_columns:
        raise SchemaError(
            f"only one of the tables has these columns: {', '.join(mismatched_columns)}"
        )
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return combined.groupBy(*(f"`{name}`" for name in left.columns)).agg(
        F.expr("count_if(_is_left)").alias(f"{sides[0]}_copies"),
        F.expr("count_if(NOT _is_left)").alias(f"{sides[1]}_copies"),
    )


def table_diff(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the rows of ``count_copies`` whose counts differ between the tables."""
    left_copies, right_copies = (F.col(f"{side}_copies") for side in sides)
    return count_copies(left, right, sides).filter(left_copies != right_copies)


def tables_equal(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two tables have the same columns and rows, ignoring order."""
    return set(left.columns) == set(right.columns) and table_diff(left, right).isEmpty()


def unseen_trips(
    batch: DataFrame, earlier: DataFrame, sizes: Mapping[int, int]
) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not already in ``earlier``.

    Both inputs index pickup hours as ``hour_no``, and ``sizes`` holds the batch row count for each
    hour that may have earlier trips. ``earlier`` can be far larger than the batch, so one scan
    filters it before any shuffle: to these hours, and to exact pickup times for as many of them as
    fit in a broadcast. Hours with the fewest rows are broadcast first, so a late-arriving trip
    never causes a whole hour to be shuffled.
    """
    hours = sorted(sizes, key=sizes.get)
    broadcast_limit = max_broadcast_rows(batch.select(PICKUP_TIME))
    num_sparse = sum(
        total <= broadcast_limit for total in accumulate(map(sizes.get, hours))
    )
    is_sparse, is_dense = (
        isin_integers("hour_no", subset)
        for subset in (hours[:num_sparse], hours[num_sparse:])
    )
    pickup_times = F.broadcast(batch.filter(is_sparse).select(PICKUP_TIME))
    candidates = earlier.filter(isin_integers("hour_no", hours))
    candidates = candidates.filter(is_dense | F.col(PICKUP_TIME).isin(pickup_times))
    counts = count_copies(candidates, batch, sides=("earlier", "batch"))
    return counts.filter("earlier_copies = 0").select(batch.columns)


def diff_redelivery(original: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Return the rows that differ between the two deliveries on the redelivered dates."""
    return table_diff(
        *_filter_to_redelivered_dates(original, redelivered), sides=("first", "resent")
    )


def summarize_redelivery_by_date(
    original: DataFrame, redelivered: DataFrame
) -> DataFrame:
    """Count each delivery's total and unmatched rows per redelivered date."""
    counts = count_copies(
        *_filter_to_redelivered_dates(original, redelivered), sides=("first", "resent")
    )
    return (
        counts.groupBy(F.to_date(PICKUP_TIME).alias("pickup_date"))
        .agg(
            F.expr("sum(first_copies) AS first_rows"),
            F.expr("sum(resent_copies) AS resent_rows"),
            F.expr("sum(greatest(first_copies - resent_copies, 0)) AS only_first"),
            F.expr("sum(greatest(resent_copies - first_copies, 0)) AS only_resent"),
        )
        .selectExpr("*", "only_first = 0 AND only_resent = 0 AS is_equal")
    )


def overwrite_redelivered_dates(
    original: DataFrame, redelivered: DataFrame
) -> DataFrame:
    """Replace the original trips with the redelivered ones on every date the redelivery covers.

    Redelivered trips with a null pickup time have no date and are dropped.
    """
    is_replaced = (
        _pickup_epoch_day(original)
        .isin(_collect_pickup_days(redelivered))
        .eqNullSafe(True)
    )
    return original.filter(~is_replaced).unionByName(
        redelivered.filter(F.col(PICKUP_TIME).isNotNull())
    )


def compare_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on ``keys``, adding a ``status``: removed, added or both."""
    value_columns = [name for name in before.columns if name not in keys]
    old, new = (
        snapshot.select(
            F.struct(*keys).alias("key"), F.struct(*value_columns).alias(side)
        )
        for side, snapshot in {"before": before, "after": after}.items()
    )
    return old.join(new, "key", "full").selectExpr(
        "key.*",
        "if(after IS NULL, 'removed', if(before IS NULL, 'added', 'both')) AS status",
        *(
            f"{side}.{name} AS {name}_{side}"
            for name in value_columns
            for side in ("before", "after")
        ),
    )


def _filter_to_redelivered_dates(
    original: DataFrame, redelivered: DataFrame
) -> list[DataFrame]:
    """Filter both deliveries to the redelivered dates, pruning date partitions where present."""
    days = _collect_pickup_days(redelivered)
    return [
        df.filter(_pickup_epoch_day(df).isin(days)).drop("pickup_date")
        for df in (original, redelivered)
    ]


def _collect_pickup_days(trips: DataFrame) -> list[int]:
    return [
        day
        for (day,) in trips.select(_pickup_epoch_day(trips))
        .dropna()
        .distinct()
        .collect()
    ]


def _pickup_epoch_day(trips: DataFrame) -> Column:
    return F.unix_date(tallies.key(trips, "pickup_date"))
