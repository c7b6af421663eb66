"""Merge-on-read Parquet table for aggregates that are too large to rewrite on every update."""

from collections.abc import Callable, Collection, Mapping
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside import filesystem

# Minimum number of layers in a bucket before it is eligible for compaction.
COMPACTION_LAYER_THRESHOLD = 8


class LayeredTable:
    """Aggregates by ``key``, where each update writes only its delta as a new layer.

    A key's total is the ``merge`` of its rows across all layers. Small layers are compacted
    periodically, and a large one only once newer layers add up to half its size, so write cost
    scales with the changes rather than the table. Keys are hashed into ``buckets``, each with its
    own layers, so that rows can be permanently deleted by rewriting just their bucket.

    A layer becomes visible once a commit marker lists it. Commits alternate between two markers
    and include the caller's metadata (``notes``), so updates are atomic. Concurrent writers are
    not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        key: str,
        buckets: int = 1,
    ) -> None:
        self.spark, self.path = spark, path
        self._schema = schema
        self._merge = merge
        self._key = key
        markers = (
            filesystem.read_marker(spark, f"{path}/_COMMIT_{slot}") for slot in (0, 1)
        )
        empty_state = {
            "version": -1,
            "notes": {},
            "layers": [[]] * buckets,
            "folded": [],
        }
        self._current = max(
            filter(None, markers), key=lambda m: m["version"], default=empty_state
        )

    @property
    def notes(self) -> dict[str, Any]:
        """Caller metadata committed with the last update."""
        return self._current["notes"]

    def bucket(self) -> Column:
        """Return an expression that hashes a row's key to its bucket ID."""
        return F.pmod(F.xxhash64(self._key), F.lit(len(self._current["layers"]))).cast(
            "int"
        )

    def layers(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the unmerged rows, scanning only ``buckets`` if given."""
        layers = self._current["layers"]
        bucket_ids = range(len(layers)) if buckets is None else buckets
        return self._read(
            [(bucket, layer) for bucket in bucket_ids for layer, _ in layers[bucket]]
        )

    def read(self) -> DataFrame:
        """Return the aggregates merged across all layers."""
        return self._merge(self.layers())

    def add(
        self, df: DataFrame, rewrite_buckets: Collection[int] = (), **notes: Any
    ) -> None:
        """Add the partial aggregates in ``df``, which is evaluated twice.

        Buckets in ``rewrite_buckets`` that receive rows are fully compacted.
        """
        row_counts = dict(df.groupBy(self.bucket()).count().collect())
        layers = list(self._current["layers"])
        target_layers = {}
        compacted = []
        for bucket, row_count in row_counts.items():
            retained = list(layers[bucket])
            target_layers[bucket] = next(n for n in count() if n not in dict(retained))
            can_compact = len(retained) >= COMPACTION_LAYER_THRESHOLD
            while retained and (
                bucket in rewrite_buckets
                or can_compact
                and _needs_compaction(retained, row_count)
            ):
                layer, layer_row_count = retained.pop()
                compacted.append((bucket, layer))
                row_count += layer_row_count
            layers[bucket] = [*retained, (target_layers[bucket], row_count)]
        if target_layers:
            self._write(
                self._merge(self._read(compacted).unionByName(df)), target_layers
            )
        self._commit(notes=notes, layers=layers, folded=compacted)
        self.blank_folded()

    def blank_folded(self) -> None:
        """Purge obsolete rows by overwriting the layers compacted in the last update."""
        if self._current["folded"]:
            partitions = F.explode(
                F.lit([list(partition) for partition in self._current["folded"]])
            )
            placeholders = self.spark.range(1, numPartitions=1).select(partitions)
            self._overwrite(
                placeholders.selectExpr(
                    "col[0] bucket", "col[1] layer", "true is_blank"
                )
            )
            self._commit(folded=[])

    def _read(self, partitions: list[tuple[int, int]]) -> DataFrame:
        paths = [
            f"{self.path}/bucket={bucket}/layer={layer}" for bucket, layer in partitions
        ]
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, target_layers: Mapping[int, int]) -> None:
        layer_map = F.map_from_arrays(
            F.lit(list(target_layers)), F.lit(list(target_layers.values()))
        )
        bucketed_df = df.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
        self._overwrite(bucketed_df.withColumn("layer", layer_map[F.col("bucket")]))

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.partitionBy("bucket", "layer").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _commit(self, **changes: Any) -> None:
        marker = self._current | changes | {"version": self._current["version"] + 1}
        filesystem.write_json(
            self.spark, f"{self.path}/_COMMIT_{marker['version'] % 2}", marker
        )
        self._current = marker


def _needs_compaction(layers: list[tuple[int, int]], newer_row_count: int) -> bool:
    """Return whether any layer has at most twice as many rows as all newer layers combined."""
    for _, row_count in reversed(layers):
        if row_count <= 2 * newer_row_count:
            return True
        newer_row_count += row_count
    return False
