"""Pack tokenized documents into training-ready matrices.

Only documents longer than the sequence length are split, and no tokens are dropped. Chunks are
packed with best-fit-decreasing, one bounded-size shard at a time, within their input partition, so
neither text nor token ids are shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.best_fit import best_fit_decreasing
from kerbside.llm.frames import flat_map, iter_chunks, map_partitions, texts
from kerbside.llm.tokens import Vocabulary

SEQUENCE_LENGTH = 2048
SHARD_TOKENS = 8_000_000

_SCHEMA = """
    shard_id long, row int, n_tokens int, id_bytes int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>
"""
_POSITION_DTYPE = np.dtype("<u2")
_ROW_GROUP_BYTES = 16 * 1024 * 1024


class DocumentChunk(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    ids: np.ndarray


class Shard(NamedTuple):
    """An in-memory shard. ``cu_seqlens`` holds the segment boundaries of each row."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


def pack_token_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, returning one sequence per ``shard_id`` and ``row``.

    ``input_ids`` holds ``length`` little-endian unsigned ids of ``id_bytes`` bytes each: first
    ``n_tokens`` tokens, then padding with the EOS id. ``position_ids`` holds 16-bit positions that
    reset at each segment. ``cu_seqlens`` holds the cumulative segment lengths, starting at 0.
    ``doc_ids`` and ``doc_starts`` give each segment's source document and token offset.

    Every input row is packed, including those with a null or duplicate id. Null or empty text
    encodes to just the EOS id. Chunks of equal length are placed in input order. The layout depends
    on the input partitioning, so write the result out before using it downstream.
    """
    if not 0 < length <= 1 << 16:
        raise ValueError("length must be from 1 to 65536")
    id_dtype = vocabulary.id_type()

    def tokenize_and_chunk(rows: Iterator[tuple]) -> Iterator[DocumentChunk]:
        encode = vocabulary.encoder()
        for doc_id, text in rows:
            ids = encode(text).astype(id_dtype)
            for start in range(0, len(ids), length):
                yield DocumentChunk(doc_id, start, ids[start : start + length])

    def build_matrix_row(segments: list[DocumentChunk]) -> tuple:
        doc_ids, starts, token_arrays = zip(*segments)
        ids = np.full(length, vocabulary.end_id, id_dtype)
        positions = np.zeros(length, _POSITION_DTYPE)
        cu_seqlens = [0]
        for tokens in token_arrays:
            cu_seqlens.append(cu_seqlens[-1] + len(tokens))
            ids[cu_seqlens[-2] : cu_seqlens[-1]] = tokens
            positions[cu_seqlens[-2] : cu_seqlens[-1]] = np.arange(len(tokens))
        buffers = ids.tobytes(), positions.tobytes()
        return cu_seqlens[-1], id_dtype.itemsize, *buffers, cu_seqlens, doc_ids, starts

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        shards = iter_chunks(
            tokenize_and_chunk(rows), shard_tokens, lambda chunk: len(chunk.ids)
        )
        for shard_id, shard in enumerate(
            shards, start=TaskContext.get().partitionId() << 24
        ):
            bins = best_fit_decreasing([len(chunk.ids) for chunk in shard], length)
            for row_index, chunk_indexes in enumerate(bins):
                yield shard_id, row_index, *build_matrix_row(
                    [shard[i] for i in chunk_indexes]
                )

    return map_partitions(texts(docs), pack_partition, _SCHEMA)


def write_token_matrices(matrices: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new Parquet directory and return a DataFrame that reads from it.

    Spark commits each task's output once, so task retries do not duplicate shards.
    """
    matrices.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return matrices.sparkSession.read.schema(matrices.schema).parquet(path)


def load_shard(matrices: DataFrame, shard_id: int) -> Shard:
    """Collect one shard to the driver as NumPy matrices."""
    rows = sorted(
        matrices.filter(F.col("shard_id") == shard_id).collect(), key=lambda r: r.row
    )
    return Shard(
        np.array([np.frombuffer(row.input_ids, f"<u{row.id_bytes}") for row in rows]),
        np.array([np.frombuffer(row.position_ids, _POSITION_DTYPE) for row in rows]),
        [row.cu_seqlens for row in rows],
    )


def unpack_segments(matrices: DataFrame) -> DataFrame:
    """Unpack sequences into one row per segment, with ``doc_id``, ``start`` offset and ``ids``."""

    def unpack_row(
        input_ids: bytes, id_bytes: int, cu_seqlens: list, doc_ids: list, starts: list
    ) -> Iterator:
        ids = np.frombuffer(input_ids, f"<u{id_bytes}").astype(np.int64)
        return zip(doc_ids, starts, np.split(ids, cu_seqlens[1:]))

    packed = matrices.select(
        "input_ids", "id_bytes", "cu_seqlens", "doc_ids", "doc_starts"
    )
    return flat_map(packed, unpack_row, "doc_id long, start long, ids array<long>")
