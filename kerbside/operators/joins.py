"""Skew-aware joins between trips and lookup tables of unknown size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

BROADCAST_LIMIT_SETTING = "spark.kerbside.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# The most frequent keys bypass the shuffle join, unless they have too few rows to cause skew.
MAX_HOT_KEYS = 200
MIN_HOT_KEY_ROWS = 100

# Assumed maximum ratio of in-memory to on-disk size, used to decide when a row count is needed.
COMPRESSION_FACTOR = 64

# Estimated sizes in a broadcast table: per-row overhead, per numeric value and per other value.
_ENTRY_BYTES = 16
_NUMBER_BYTES = 8
_OTHER_VALUE_BYTES = 40


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, row_count: float | None = None) -> bool:
    """Return whether ``df`` is within the broadcast limit.

    Pass an upper bound as ``row_count`` if one is known. Otherwise the on-disk size is used,
    falling back to counting rows when the files are within the limit but might exceed it once
    decompressed.
    """
    if row_count is None:
        size_bytes = estimate_size_bytes(df)
        limit = broadcast_limit(df.sparkSession)
        if size_bytes > limit or size_bytes * COMPRESSION_FACTOR <= limit:
            return size_bytes <= limit
        row_count = df.count()
    return row_count <= max_broadcast_rows(df)


def max_broadcast_rows(df: DataFrame) -> int:
    """Estimate how many rows with the schema of ``df`` fit within the broadcast limit."""
    field_sizes = (
        _NUMBER_BYTES if isinstance(field.dataType, NumericType) else _OTHER_VALUE_BYTES
        for field in df.schema
    )
    return broadcast_limit(df.sparkSession) // (_ENTRY_BYTES + sum(field_sizes))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    lookup_rows: float | None = None,
) -> DataFrame:
    """Perform a skew-aware inner, left, left semi or left anti join.

    A lookup within the broadcast limit is broadcast, so the facts are not shuffled. With a larger
    lookup, facts with a hot or null key still avoid the shuffle and are matched against only the
    lookup rows for the hot keys. The rest use a sort-merge join without replicating the lookup,
    and adaptive query execution (AQE) splits any partition that is still skewed.
    """
    if fits_broadcast(lookup, lookup_rows):
        return facts.join(F.broadcast(lookup), join_key, how)

    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        lookup = lookup.select(join_key).distinct()
    hot_keys = _find_hot_keys(facts, join_key)
    lookup_counts = dict(
        lookup.filter(F.col(join_key).isin(hot_keys))
        .groupBy(join_key)
        .count()
        .collect()
    )
    # Exclude keys that are also frequent in the lookup to keep the broadcast below bounded.
    hot_keys = [
        key for key in hot_keys if lookup_counts.get(key, 0) <= MIN_HOT_KEY_ROWS
    ]
    is_hot_key = F.col(join_key).isin(hot_keys)

    skewed_df = facts.filter(is_hot_key | F.col(join_key).isNull())
    if is_semi_or_anti:
        has_match = F.col(join_key).isin(list(lookup_counts)).eqNullSafe(True)
        skewed_df = skewed_df.filter(has_match if how == "left_semi" else ~has_match)
        # AQE can only split a skewed join when both sides come directly from a shuffle.
        lookup = lookup.hint("rebalance")
    else:
        skewed_df = skewed_df.join(
            F.broadcast(lookup.filter(is_hot_key)), join_key, how
        )
    non_skewed_df = facts.filter(F.col(join_key).isNotNull() & ~is_hot_key)
    return non_skewed_df.join(lookup.hint("merge"), join_key, how).unionByName(
        skewed_df
    )


def _find_hot_keys(facts: DataFrame, join_key: str) -> list:
    """Find hot keys with a bounded top-k sketch. Streams can't be pre-scanned, so return none."""
    if facts.isStreaming:
        return []
    top_k_expr = F.call_function(
        "approx_top_k", join_key, F.lit(MAX_HOT_KEYS), F.lit(5 * MAX_HOT_KEYS)
    )
    (top_keys,) = facts.filter(F.col(join_key).isNotNull()).agg(top_k_expr).first()
    return [key for key, row_count in top_keys if row_count >= MIN_HOT_KEY_ROWS]
