"""Vector bin packing of training examples into sequences.

Each sequence has limits on its tokens, segments and loss tokens. The dot-product heuristic
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011) fills one sequence at a time, always
choosing the example whose demand vector best aligns with the remaining capacity.

Examples are hash-partitioned into bounded pools that are packed independently. Only their sizes
are shuffled, never their token ids. The result is independent of the input partitioning, unless an
example has so many duplicates that they must be distributed by row position instead.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.frames import (
    broadcast_if_small,
    iter_chunks,
    map_groups,
    map_partitions,
    sanitize_text,
    texts,
)
from kerbside.llm.tokens import Vocabulary
from kerbside.workspace import checkpoint

POOL_EXAMPLES = 4096

# To avoid skew, duplicates are spread across pools if they would exceed this fraction of one pool.
_MAX_DUPLICATE_FRACTION = 1 / 8
_TURNS_PER_CHUNK = 4096


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_examples: int = POOL_EXAMPLES,
) -> DataFrame:
    """Assign each row of ``examples`` a ``sequence_id`` and an ``offset`` within that sequence.

    The input needs ``length`` and ``loss_tokens`` columns, where null is treated as 0. Other
    columns pass through, but any existing ``sequence_id`` or ``offset`` is replaced. Offsets are
    contiguous, and duplicate rows are each packed. An example that exceeds a limit on its own gets
    nulls, so split such examples first, as ``pack_documents`` and ``pack_conversations`` do.
    """
    examples = examples.drop("sequence_id", "offset")

    def pack_pool(pool_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        sequence_id = pool_id << 32
        for chunk in iter_chunks(rows, 2 * pool_examples):
            demands = np.array(
                [(length, 1, loss_tokens) for length, loss_tokens, _ in chunk]
            )
            for oversized_idx in np.flatnonzero(
                (demands > astuple(limits)).any(axis=1)
            ):
                yield chunk[oversized_idx][2], None, None
            for bin_items in dot_product_packing(demands, astuple(limits)):
                offset = 0
                for length, _, example in (chunk[idx] for idx in bin_items):
                    yield example, sequence_id, offset
                    offset += length
                sequence_id += 1

    sizes = (
        f"greatest(bigint(example.{name}), 0) AS {name}"
        for name in ("length", "loss_tokens")
    )
    pooled = _assign_pools(examples, pool_examples).selectExpr(
        "pool", *sizes, "example"
    )
    schema = f"example struct<{examples.schema.toDDL()}>, sequence_id long, offset long"
    packed = map_groups(pooled, pack_pool, schema, order=[F.to_json("example")])
    return packed.select("example.*", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack plain documents, where every token contributes to the loss. Return one row per segment.

    A document is encoded as its token ids plus the end token; null or empty text has only the end
    token. It is split only if it doesn't fit in a sequence. Each segment has a ``doc_id``, a
    ``start`` offset into the document's ``doc_tokens`` tokens, a ``length``, an ``ids_crc32``
    checksum of its token ids as little-endian 32-bit integers, a ``sequence_id`` and an ``offset``.
    Rows with a null or duplicate ``doc_id`` are packed like any other.
    """
    max_length = min(limits.tokens, limits.loss_tokens)

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = vocabulary.encoder()
        for doc_id, text in rows:
            token_ids = encode(text)
            for start in range(0, len(token_ids), max_length):
                segment = token_ids[start : start + max_length]
                yield doc_id, start, len(segment), zlib.crc32(segment), len(token_ids)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    segments = map_partitions(texts(docs), split_documents, schema)
    examples = segments.withColumn("loss_tokens", F.col("length"))
    return pack_examples(examples, limits).drop("loss_tokens")


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Pack instruction data, where only the turns of ``loss_role`` contribute to the loss.

    ``turns`` has a ``conv_id``, a ``turn`` number, a ``role`` and a ``text``. A conversation is
    encoded as its turns in order, each followed by the end token. If it exceeds a limit, it is
    split into segments guaranteed to fit. Each segment has a ``conv_id``, ``start``, ``length``,
    ``loss_tokens``, ``sequence_id`` and ``offset``. Null turn numbers sort first, and on ties
    non-loss turns come first. Turns with a null ``conv_id`` form a single conversation.
    """

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = vocabulary.encoder()
        for *turn_key, text in rows:
            yield *turn_key, len(encode(text))

    key_cols = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    counts = map_partitions(
        turns.select(*key_cols, F.col("role").eqNullSafe(loss_role), sanitize_text()),
        count_tokens,
        "conv_id long, turn long, bears_loss boolean, tokens long",
    )
    counts = counts.groupBy("conv_id", "turn", "bears_loss").agg(
        F.sum("tokens").alias("tokens")
    )
    fits = (F.col("total") <= limits.tokens) & (
        F.col("total_loss") <= limits.loss_tokens
    )
    step = F.when(fits, limits.tokens).otherwise(min(limits.tokens, limits.loss_tokens))
    overlap = F.expr("least(first + tokens, start + step) - greatest(first, start)")
    segments = (
        _with_positions(counts)
        .withColumn("step", step.cast("long"))
        .selectExpr(
            "*",
            "explode(sequence(first - first % step, first + tokens - 1, step)) start",
        )
        .groupBy("conv_id", "start")
        .agg(
            F.sum(overlap).alias("length"),
            F.sum(F.when(F.col("bears_loss"), overlap).otherwise(0)).alias(
                "loss_tokens"
            ),
        )
    )
    return pack_examples(segments, limits)


def dot_product_packing(
    demands: np.ndarray, capacity: Sequence[int]
) -> list[list[int]]:
    """Return the row indices of ``demands`` in each bin, omitting rows that exceed the capacity.

    The plain dot product picks large items first, which works best with one binding constraint.
    With several, it leaves too many small items for the end. So if it wastes capacity, packing is
    rerun with most of each item's magnitude normalised away, and the better result is returned.
    """
    capacity = np.array(capacity)
    baseline_bins = list(_fill_bins(demands, capacity, flattening=0.0))
    if len(baseline_bins) <= ceil(1.01 * (demands.sum(axis=0) / capacity).max()):
        return baseline_bins
    return min(
        baseline_bins, list(_fill_bins(demands, capacity, flattening=0.9)), key=len
    )


def _assign_pools(examples: DataFrame, pool_examples: int) -> DataFrame:
    """Wrap each row in an ``example`` struct and assign it a ``pool``.

    Row positions are checkpointed so that task retries produce the same assignment.
    """
    df = examples.select(F.struct("*").alias("example"))
    content_hash = F.xxhash64(F.to_json("example"))
    position = F.monotonically_increasing_id()
    df = checkpoint(df.withColumns({"content": content_hash, "position": position}))
    num_pools = max(ceil(df.count() / pool_examples), 1)
    max_copies = max(_MAX_DUPLICATE_FRACTION * pool_examples, 1)
    hot_keys = checkpoint(
        df.groupBy("content").count().filter(F.col("count") > max_copies)
    )
    pool_hash = F.expr("nvl2(count, xxhash64(position), content)")
    return df.join(broadcast_if_small(hot_keys), "content", "left").select(
        F.pmod(pool_hash, F.lit(num_pools)).alias("pool"), "example"
    )


def _fill_bins(
    demands: np.ndarray, capacity: np.ndarray, flattening: float
) -> Iterator[list]:
    """Fill bins greedily, yielding the item indices in each.

    Dimensions are scaled by capacity and weighted by total demand, so the tightest one dominates.
    Items with equal demands are packed in input order.
    """
    shapes, shape_indices = np.unique(demands, axis=0, return_inverse=True)
    pending: list[list[int]] = [[] for _ in shapes]
    for item_idx, shape_idx in reversed(
        list(enumerate(shape_indices.ravel().tolist()))
    ):
        pending[shape_idx].append(item_idx)
    weighted = shapes * (demands.sum(axis=0) / capacity) / capacity**2
    weighted /= (weighted * shapes).sum(axis=1, keepdims=True) ** (flattening / 2)
    demands_by_dim = np.ascontiguousarray(shapes.T)

    is_pending = (shapes <= capacity).all(axis=1)
    while is_pending.any():
        bin_items = []
        remaining = capacity.copy()
        fits = is_pending
        while fits.any():
            best_idx = np.where(fits, weighted @ remaining, -1).argmax()
            bin_items.append(pending[best_idx].pop())
            is_pending[best_idx] = bool(pending[best_idx])
            remaining -= shapes[best_idx]
            fits = is_pending & (demands_by_dim <= remaining[:, None]).all(axis=0)
        yield bin_items


def _with_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's token offset ``first``, and its conversation's ``total`` and ``total_loss``.

    The running sum is computed in two stages, within and across chunks of turns, so that a very
    long conversation isn't sorted in a single task.
    """
    turns = checkpoint(
        turns.withColumn("stretch", F.expr(f"turn DIV {_TURNS_PER_CHUNK}"))
    )
    join_key = F.struct("conv_id", "stretch").alias("keys")
    conv_window = Window.partitionBy("conv_id")
    chunk_offsets = (
        turns.groupBy("conv_id", "stretch")
        .agg(
            F.sum("tokens").alias("size"),
            F.expr("sum(if(bears_loss, tokens, 0)) AS loss"),
        )
        .select(
            join_key,
            (F.sum("size").over(conv_window.orderBy("stretch")) - F.col("size")).alias(
                "before"
            ),
            F.sum("size").over(conv_window).alias("total"),
            F.sum("loss").over(conv_window).alias("total_loss"),
        )
    )
    running_total = F.sum("tokens").over(
        Window.partitionBy("keys").orderBy("turn", "bears_loss")
    )
    joined = turns.select("*", join_key).join(chunk_offsets, "keys")
    return joined.withColumn("first", F.col("before") + running_total - F.col("tokens"))
