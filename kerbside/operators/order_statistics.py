"""Exact quantiles and ranks without sorting an entire group in one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, and a window
over the group sorts them in one task. This module counts the values first and assigns them to
narrow log-scale buckets. One cumulative sum runs over a group's buckets (fewer than 100,000 for
the full range of doubles), and another over the distinct values within each bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.workspace import checkpoint

# Monotonically non-decreasing. Clamping keeps infinities and NaN (which sorts last) in order.
_VALUE_BUCKET_EXPR = (
    "floor(greatest(least(signum(value) * log1p(abs(value)), 800), -800) * 64)"
)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Rank each distinct non-null value of ``value_col`` within its group.

    Returns the ``keys``, ``value``, its frequency (``copies``), the number of rows with a smaller
    value (``below``) and ``group_size``. Null keys are grouped like any other key.
    """
    value_col = F.col(value_col) if isinstance(value_col, str) else value_col
    value_counts = checkpoint(
        df.select(*keys, value_col.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("band", F.struct(*keys, F.expr(f"{_VALUE_BUCKET_EXPR} AS band_no")))
    )
    group_window = Window.partitionBy(*(f"band.{key}" for key in keys))
    bucket_offsets = (
        value_counts.groupBy("band")
        .agg(F.expr("sum(copies) AS size"))
        .select(
            "band",
            (
                F.sum("size").over(group_window.orderBy("band.band_no")) - F.col("size")
            ).alias("start"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    cumulative_count = F.sum("copies").over(Window.partitionBy("band").orderBy("value"))
    count_below = cumulative_count + F.expr("start - copies")
    return value_counts.join(bucket_offsets, "band").select(
        *keys, "value", "copies", count_below.alias("below"), "group_size"
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column | str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``group_size`` and one named column per quantile for each group, ignoring null values.

    Quantile p is the value at position p * (n - 1), linearly interpolated between adjacent values.
    """

    def build_value_expr(position: str) -> str:
        return f"max(CASE WHEN below <= {position} THEN value END)"

    def interpolate_quantile(probability: float) -> Column:
        position = f"({float(probability)!r}D * (group_size - 1))"
        lower = build_value_expr(f"floor({position})")
        upper = build_value_expr(f"ceil({position})")
        weight = f"({position} - floor({position}))"
        interpolated = f"{lower} * (1 - {weight}) + {upper} * {weight}"
        return F.expr(
            f"CASE WHEN {lower} = {upper} THEN {lower} ELSE {interpolated} END"
        )

    return (
        rank_distinct_values(df, keys, value_col)
        .groupBy(*keys, "group_size")
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            )
        )
    )
