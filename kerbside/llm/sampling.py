"""Deterministic, size-limited sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 1000

_HASH_RANGE = 1 << 62


def sample_per_label(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows per non-null ``label``, selected by a hash of ``doc_id``.

    A map-side prefilter, sized from the label counts, keeps the shuffle close to the requested
    sample size. Rows with a null ``doc_id`` are excluded, and the rest are deduplicated by
    ``doc_id`` within each label.
    """
    df = df.filter("label IS NOT NULL AND doc_id IS NOT NULL")
    counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    if not counts:
        return df.limit(0)
    cutoffs = [
        (label, int(_HASH_RANGE * min(1.25 * max_rows / n, 1))) for label, n in counts
    ]
    cutoff = F.create_map(*(F.lit(value) for pair in cutoffs for value in pair))[
        F.col("label")
    ]
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE))
    candidates = df.filter(id_hash < cutoff).dropDuplicates(["label", "doc_id"])
    row_num = F.row_number().over(Window.partitionBy("label").orderBy(id_hash))
    return (
        candidates.withColumn("place", row_num)
        .filter(F.col("place") <= max_rows)
        .drop("place")
    )


def choose_num_epochs(num_examples: int) -> int:
    """Return the number of training epochs. Smaller samples need more epochs to converge."""
    return min(max(8000 // max(num_examples, 1), 3), 30)
