"""Near-duplicate detection using bottom-k MinHash sketches.

1. Hash each document's shingles with a single hash function and keep the smallest values as its
   sketch. Documents with identical shingle sets are collapsed into one representative.
2. Build a posting list for each sketch value. Near-duplicates share many values, so a document
   only needs to be indexed in its shortest lists, and common phrases generate no candidates.
3. Merge posting lists with nearly identical members into pools, since a group of duplicates
   produces many such lists.
4. Prune oversized pools in linear time. Near-duplicates of the most typical member (the pivot) are
   linked to it and need not be compared with each other. Members with too many unique shingles to
   have a near-duplicate, such as pages generated from one template, are skipped entirely.
5. Split the rest of each pool into blocks. A task processes one tile (a pair of blocks) at a time,
   estimates similarities from union sketches and emits the candidate documents.
6. Verify candidates exactly on their full shingle sets. Each tile emits a spanning forest rather
   than all matching pairs, and the connected components of all edges are the groups.

Posting lists are never capped or sampled.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kerbside.llm.components import connected_components
from kerbside.llm.frames import (
    broadcast_if_small,
    join_by_doc_id,
    flat_map,
    map_groups,
    texts,
)
from kerbside.llm.shingles import NearCopyRule, intersection_sizes, iter_spanning_edges
from kerbside.workspace import checkpoint

BLOCK_DOCUMENTS = 384

# Documents with more shingles than this count as several when sizing blocks, to bound tile memory.
_SHINGLES_PER_DOCUMENT = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: NearCopyRule = NearCopyRule(),
    block_size: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component of near-duplicates, and that
    document is the one kept. Null texts and texts without words match nothing. Rows with a null id
    also match nothing; they are kept and have no component. Other rows that share an id form one
    document with the edges of all its texts. ``block_size`` sets the number of documents per block,
    and so the work per task, without affecting the result.
    """
    docs = texts(docs)
    sketches = checkpoint(_compute_sketches(docs, rule))
    representatives = checkpoint(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    )
    roots = connected_components(
        _find_duplicate_edges(docs, representatives, rule, block_size)
    )
    digest_roots = representatives.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    digest_roots = digest_roots.selectExpr("digest", "coalesce(root, doc_id) AS root")
    return (
        sketches.join(digest_roots, "digest", "left")
        .withColumn(
            "component_id", F.expr("nvl2(doc_id, coalesce(root, doc_id), NULL)")
        )
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearCopyRule = NearCopyRule()
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns.

    Rows that share a kept id are deduplicated by text. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, rule).filter("doc_id IS NOT NULL")
    status = groups.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_ids = checkpoint(status.filter("NOT kept OR n > 1").drop("n"))
    unaffected = docs.join(broadcast_if_small(affected_ids), "doc_id", "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected.select(docs["*"])
    duplicates = docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    return unaffected.select(docs["*"]).unionByName(
        duplicates.dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(docs: DataFrame, rule: NearCopyRule) -> DataFrame:
    def compute_sketch(doc_id: int, text: str) -> Iterator[tuple]:
        shingles = rule.shingles(text)
        yield doc_id, len(shingles), xxh3_128_digest(shingles), shingles[
            : rule.sketch_size
        ].copy()

    return flat_map(
        docs,
        compute_sketch,
        "doc_id long, n_shingles long, digest binary, sketch array<long>",
    )


def _find_duplicate_edges(
    docs: DataFrame, representatives: DataFrame, rule: NearCopyRule, block_size: int
) -> DataFrame:
    """Return verified edges with the same connected components as the full near-duplicate graph."""
    indexed_docs = checkpoint(_assign_posting_lists(representatives, rule))
    shingle_sets = checkpoint(
        _compute_shingle_sets(
            join_by_doc_id(docs, indexed_docs.select("doc_id")).distinct(), rule
        )
    )
    members = checkpoint(_pool_posting_lists(indexed_docs, block_size))

    member_flags = checkpoint(
        _classify_pool_members(members.filter("is_crowded"), shingle_sets, rule)
    )
    members = members.join(member_flags, ["doc_id", "pivot"], "left").fillna(False)
    members = members.filter("NOT (is_crowded AND is_alone)")

    candidates = _find_candidates(_build_tiles(members, shingle_sets, block_size), rule)
    pivot_edges = member_flags.filter("is_settled").select("doc_id", "pivot")
    return pivot_edges.union(_verify_candidates(candidates, shingle_sets, rule))


def _assign_posting_lists(representatives: DataFrame, rule: NearCopyRule) -> DataFrame:
    """Assign posting lists to each document that could have a near-duplicate (prefix filtering).

    Two sketches with ``min_overlap`` shared values still share one after each drops its
    ``min_overlap - 1`` most frequent values. Values in only one sketch cannot produce a match.
    """
    postings = representatives.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    lengths = (
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    lists_by_doc = (
        postings.join(checkpoint(lengths), "value")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("length", "value")))["value"].alias(
                "lists"
            ),
            F.ceil(F.min("n_shingles") * rule.percent / 100).alias("least_common"),
            F.greatest(F.max("n_shingles") / _SHINGLES_PER_DOCUMENT, F.lit(1.0)).alias(
                "weight"
            ),
            F.sum("length").alias("typicality"),
        )
    )
    min_overlap = F.least("least_common", F.lit(rule.least_agreement)).cast("int")
    prefix_length = F.size("lists") - min_overlap + 1
    return lists_by_doc.filter(prefix_length > 0).select(
        "doc_id",
        "weight",
        "typicality",
        F.slice("lists", 1, prefix_length).alias("lists"),
    )


def _compute_shingle_sets(docs: DataFrame, rule: NearCopyRule) -> DataFrame:
    """Recompute shingle sets for indexed documents, which is cheaper than storing all sets."""

    def compute_shingles(doc_id: int, text: str) -> Iterator[tuple]:
        shingles = rule.shingles(text)
        if len(shingles):
            yield doc_id, shingles[: rule.sketch_size].tobytes(), shingles.tobytes()

    return flat_map(
        docs, compute_shingles, "doc_id long, sketch binary, shingles binary"
    )


def _pool_posting_lists(indexed_docs: DataFrame, block_size: int) -> DataFrame:
    """Return one row per document and ``pool``, with the pool's ``pivot`` and ``is_crowded`` flag.

    Lists are merged if they have the same most typical member and the same minimum-hash member,
    which happens with probability roughly equal to their overlap. Merging only adds comparisons.
    """
    postings = indexed_docs.withColumn("value", F.explode("lists")).drop("lists")
    lists = postings.groupBy("value").agg(
        F.count("*").alias("size"),
        (F.sum("weight") > block_size).alias("is_crowded"),
        F.max(F.struct("typicality", "doc_id"))["doc_id"].alias("pivot"),
        F.min(F.xxhash64("doc_id")).alias("least_hash"),
    )
    pool = F.xxhash64("is_crowded", "pivot", "least_hash").alias("pool")
    lists = checkpoint(
        lists.filter("size > 1").select("value", "is_crowded", "pivot", pool)
    )
    return postings.join(lists, "value").drop("value", "typicality").distinct()


def _classify_pool_members(
    members: DataFrame, shingle_sets: DataFrame, rule: NearCopyRule
) -> DataFrame:
    """Flag members that match their pivot (``is_settled``) or can match no member (``is_alone``).

    ``is_alone`` uses an upper bound on similarity: at best, a member shares all its non-unique
    shingles with a partner that has no others, unless even the smallest member is larger than that.
    """

    def compare_to_pivot(
        doc_id: int, pivot: int, doc_bytes: bytes, pivot_bytes: bytes
    ) -> Iterator[tuple]:
        doc_set = _unpack_hashes(doc_bytes)
        pivot_set = _unpack_hashes(pivot_bytes)
        extra = np.setdiff1d(doc_set, pivot_set, assume_unique=True)
        is_linked = rule.links(len(doc_set) - len(extra), len(doc_set) + len(pivot_set))
        yield doc_id, pivot, len(doc_set), is_linked, extra

    doc_sets = join_by_doc_id(
        shingle_sets, members.select("doc_id", "pivot").distinct()
    )
    pivots = join_by_doc_id(
        shingle_sets, members.selectExpr("pivot AS doc_id").distinct()
    )
    pivots = checkpoint(
        pivots.selectExpr("doc_id AS pivot", "shingles AS pivot_shingles")
    )
    pivots = broadcast_if_small(pivots, F.length("pivot_shingles"))
    pairs = doc_sets.join(pivots, "pivot").select(
        "doc_id", "pivot", "shingles", "pivot_shingles"
    )
    schema = "doc_id long, pivot long, size long, is_linked boolean, extra array<long>"
    comparisons = checkpoint(flat_map(pairs, compare_to_pivot, schema))
    unique_shingles = (
        comparisons.select("doc_id", "pivot", F.explode("extra").alias("shingle"))
        .groupBy("pivot", "shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
    )
    min_sizes = checkpoint(
        comparisons.groupBy("pivot").agg(F.min("size").alias("smallest"))
    )
    member_stats = (
        comparisons.drop("extra")
        .unionByName(unique_shingles.drop("shingle"), allowMissingColumns=True)
        .groupBy("doc_id", "pivot")
        .agg(
            F.bool_or("is_linked").alias("is_settled"),
            F.count("size").alias("texts"),
            F.max("size").alias("size"),
            (F.max("size") - F.count("holders")).alias("shared"),
        )
        .join(min_sizes, "pivot")
    )
    can_match = rule.links(
        F.col("shared"), F.col("size") + F.greatest("smallest", "shared")
    )
    is_isolated = ~can_match & (F.col("texts") == 1)
    return member_stats.select(
        "doc_id", "pivot", "is_settled", is_isolated.alias("is_alone")
    )


def _build_tiles(
    members: DataFrame, shingle_sets: DataFrame, block_size: int
) -> DataFrame:
    """Split each pool into blocks and replicate each block to every tile it belongs to.

    Blocks of members not linked to the pivot are numbered first and paired with all blocks. Blocks
    of linked (``is_settled``) members are paired only with the former, so a pool whose members are
    all linked to the pivot produces no tiles.
    """

    def count_blocks(condition: str):
        return F.ceil(F.sum(F.expr(f"if({condition}, weight, 0)")) / block_size).cast(
            "int"
        )

    block_counts = members.groupBy("pool").agg(
        count_blocks("NOT is_settled").alias("open"),
        count_blocks("is_settled").alias("closed"),
    )
    block_counts = broadcast_if_small(checkpoint(block_counts.filter("open > 0")), 24)
    block_id = "if(is_settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open))"
    blocks = (
        members.join(block_counts, "pool")
        .join(shingle_sets.drop("shingles"), "doc_id")
        .groupBy("pool", "open", "closed", F.expr(block_id).cast("int").alias("block"))
        .agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
    )
    partners = F.expr("sequence(0, if(block < open, open + closed, open) - 1)")
    return blocks.withColumn("partner", F.explode(partners)).selectExpr(
        "array(pool, least(block, partner), greatest(block, partner)) AS tile",
        "members",
    )


def _find_candidates(tiles: DataFrame, rule: NearCopyRule) -> DataFrame:
    """Return each tile's candidate documents, based on union-sketch similarity estimates."""

    def filter_tile(_: list[int], blocks: Iterator[tuple]) -> Iterator[tuple]:
        members = [
            (side, *doc.values())
            for side, (block,) in enumerate(blocks)
            for doc in block
        ]
        sides, ids, sketches = zip(*members)
        # Pairs within a block are compared only in that block's single-block (diagonal) tile.
        pair_mask = (
            np.not_equal.outer(sides, sides)
            if any(sides)
            else ~np.eye(len(ids), dtype=bool)
        )
        if indices := rule.promising(
            [_unpack_hashes(sketch) for sketch in sketches], pair_mask
        ):
            yield (sorted({ids[index] for index in indices}),)

    return map_groups(tiles, filter_tile, "candidates array<long>").distinct()


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, rule: NearCopyRule
) -> DataFrame:
    def verify_tile(_: int, members: Iterator[tuple]) -> Iterator[tuple]:
        ids, shingles = zip(
            *((doc_id, _unpack_hashes(packed)) for doc_id, packed in members)
        )
        sizes = np.array([len(hashes) for hashes in shingles])
        is_linked = rule.links(intersection_sizes(shingles), sizes[:, None] + sizes)
        for node, root in iter_spanning_edges(is_linked):
            yield ids[node], ids[root]

    members = candidates.select(F.xxhash64("candidates").alias("tile"), "candidates")
    members = members.select("tile", F.explode("candidates").alias("doc_id"))
    members = members.join(shingle_sets, "doc_id").select("tile", "doc_id", "shingles")
    return map_groups(
        members, verify_tile, "doc_id long, other_id long", order=["doc_id"]
    )


def _unpack_hashes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)
