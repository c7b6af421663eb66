"""Graph algorithms over the city grid, with cells as nodes and trips as edges.

Every algorithm first aggregates trips to one edge per pair of cells, which bounds even the busiest
node's degree by the number of cells. It then iterates on a node table with one row per cell. Edges
are cached and partitioned by target, so an iteration needs no shuffle as long as the node table is
small enough to broadcast. The node table is checkpointed after every iteration, so losing an
executor only recomputes that iteration and never rescans the trips.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.cells import is_well_formed_cell_key
from kerbside.operators import geocoding
from kerbside.operators.joins import join_lookup
from kerbside.sources.schemas import DROPOFF_CELL, PICKUP_CELL
from kerbside.workspace import checkpoint

SHORT_TRIP_MILES = 1.0
MIN_EDGES_PER_PARTITION = 50_000
MAX_EDGES_PER_PARTITION = 2_000_000

# Cannot collide with a real cell, since node IDs start at zero.
_VIRTUAL_NODE_ID = -1


@dataclass(frozen=True)
class CellGraph:
    """Graph of trips between the lookup's cells, even those with duplicate or incomplete entries.

    ``names`` maps each of the ``size`` cells to a numeric ``node`` ID. IDs are much cheaper to
    iterate on than strings, and they follow the cell key order, so they break ties the same way.
    ``legs`` is the edge list: ``trips`` and their mean ``length`` per ``source`` and ``target``.
    """

    names: DataFrame
    size: int
    legs: DataFrame

    @classmethod
    def of(cls, trips: DataFrame, zone_cells: DataFrame) -> "CellGraph":
        """Build the graph in one scan of the trips."""
        cells = (
            geocoding.normalize_lookup(zone_cells)
            .select("cell")
            .distinct()
            .orderBy("cell")
        )
        # Checkpoint to keep the IDs stable; recomputation could assign different ones.
        node_ids = checkpoint(cells.withColumn("node", F.monotonically_increasing_id()))
        size = node_ids.count()
        edges = (
            geocoding.join_both_ends(trips, node_ids, "inner", lookup_rows=size)
            .groupBy("pickup_node", "dropoff_node")
            .agg(F.count("*"), F.avg("trip_distance"))
            .toDF("source", "target", "trips", "length")
        )
        return cls(node_ids, size, checkpoint(edges))

    def trip_ends(self) -> DataFrame:
        """Count ``pickups`` and ``dropoffs`` for each ``node`` with at least one trip."""
        unpivot_expr = (
            "stack(2, source, trips, 0L, target, 0L, trips) AS (node, out, in)"
        )
        return checkpoint(
            self.legs.selectExpr(unpivot_expr)
            .groupBy("node")
            .agg(F.sum("out").alias("pickups"), F.sum("in").alias("dropoffs"))
        )

    def look_up(
        self, df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join two tables that each have at most one row per node; ``key`` may be skewed."""
        return join_lookup(df, lookup, key, how, lookup_rows=self.size)

    def named(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add cell key columns, each specified as ``<new column>=<node ID column>``."""
        for cell_col, node_col in columns.items():
            df = self.look_up(df, self.names.toDF(cell_col, node_col), node_col, "left")
        return df


def filter_short_trips(trips: DataFrame, miles: float = SHORT_TRIP_MILES) -> DataFrame:
    """Keep trips between different cells that are short enough to treat the cells as neighbours."""
    return trips.filter(F.col("trip_distance") <= miles).filter(
        f"{PICKUP_CELL} <> {DROPOFF_CELL}"
    )


def compute_pagerank(
    graph: CellGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the cells for a fixed number of iterations, weighting edges by trip count.

    Besides the score from incoming edges, every cell gets an equal share of the teleport mass and
    of the score of dangling nodes (cells without pickups). A virtual node holds that share for the
    next iteration, so each iteration is one join and one sum, with no global aggregate in between.
    """
    nodes = graph.trip_ends()
    size, num_dangling = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(pickups = 0)"
    ).first()
    initial_share = (1 - damping + damping * num_dangling / size) / size
    scores = nodes.select("node", F.lit(1 / size).alias("score")).union(
        nodes.sparkSession.range(0, 1, numPartitions=1).select(
            F.lit(_VIRTUAL_NODE_ID), F.lit(initial_share)
        )
    )
    new_score = F.expr("sum(score * weight)")
    with _cache_by_target(
        checkpoint(_compute_transition_weights(graph.legs, nodes, size, damping))
    ) as edges:
        for _ in range(iterations):
            contributions = _join_source_nodes(edges, scores, size + 1)
            scores = checkpoint(
                contributions.groupBy("target").agg(new_score).toDF("node", "score")
            )
    return graph.named(graph.look_up(nodes, scores, "node"), cell="node").selectExpr(
        "cell", "dropoffs AS number_of_dropoffs", "score"
    )


def _compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, size: int, damping: float
) -> DataFrame:
    """Compute the PageRank transition ``weight`` from each ``source`` to each ``target``."""
    edge_weights = _join_source_nodes(
        edges, nodes.select("node", "pickups"), size
    ).select("source", "target", (F.expr("trips / pickups") * damping).alias("weight"))
    to_cells = edge_weights.union(
        nodes.select(F.lit(_VIRTUAL_NODE_ID), "node", F.lit(1.0))
    )
    # Dangling scores are redistributed next iteration, so the virtual node collects them now.
    dangling_nodes = nodes.filter("pickups = 0").selectExpr("node AS target")
    to_dangling = join_lookup(
        to_cells, dangling_nodes, "target", "left_semi", lookup_rows=size
    )
    to_virtual_node = (
        to_dangling.select("source", (F.col("weight") * damping).alias("weight"))
        .union(nodes.select("node", F.lit(1 - damping)))
        .groupBy("source")
        .agg(
            F.lit(_VIRTUAL_NODE_ID).alias("target"),
            (F.sum("weight") / size).alias("weight"),
        )
    )
    return to_cells.unionByName(to_virtual_node)


def compute_distances_from_hub(graph: CellGraph) -> DataFrame:
    """Compute shortest-path distances from the cell with most pickups to every reachable cell.

    Runs Bellman-Ford until convergence. Only edges out of nodes that improved in the previous
    iteration are relaxed; a self-loop on each node carries its best distance forward.
    """
    nodes = graph.trip_ends()
    hub = checkpoint(nodes.orderBy(F.desc("pickups"), "node").limit(1))
    trip_edges = graph.legs.filter("source <> target").select(
        "source", "target", "length"
    )
    self_loops = nodes.selectExpr("node", "node", "0D")

    distances = hub.selectExpr("node", "0D AS distance", "true AS improved")
    min_distance = F.expr("min(distance + length)")
    improved = F.expr(
        "NOT min(distance + length) <=> min(distance) FILTER (WHERE source = target)"
    )
    with _cache_by_target(trip_edges.union(self_loops)) as edges:
        while not distances.filter("improved").isEmpty():
            candidates = _join_source_nodes(edges, distances, graph.size).filter(
                "improved OR source = target"
            )
            relaxed = candidates.groupBy("target").agg(min_distance, improved)
            distances = checkpoint(relaxed.toDF(*distances.columns))

    direct_edges = _join_source_nodes(trip_edges, hub, 1).selectExpr(
        "target AS node", "length"
    )
    return graph.named(
        graph.look_up(distances, direct_edges, "node", "left"), cell="node"
    ).selectExpr("cell", "distance AS shortest_distance", "length AS direct_distance")


def find_catchments(graph: CellGraph) -> DataFrame:
    """Find the connected components formed by linking each cell to its most frequent target.

    Each cell has at most one outgoing link, so all paths in a component end in the same cycle or
    sink. Pointer doubling reaches it in a number of steps logarithmic in the longest path: each
    step doubles how far ``ahead`` points, while ``lowest`` tracks the smallest node ID visited.
    The smallest node ID in the cycle then becomes the label of the whole component.
    """
    links = checkpoint(
        graph.legs.groupBy("source")
        .agg(F.expr("min(struct(-trips, target)).target AS target"))
        .selectExpr("stack(2, source, target, target, NULL) AS (node, link)")
        .groupBy("node")
        .agg(F.expr("max(link) AS link"))
    )

    def follow_pointer(df: DataFrame, key: str, *columns: str) -> DataFrame:
        targets = df.selectExpr(
            f"node AS {key}", *(f"{c} AS {c}_there" for c in columns)
        )
        return graph.look_up(df, targets, key)

    def double_pointers(df: DataFrame) -> DataFrame:
        return follow_pointer(df, "ahead", "ahead", "lowest").selectExpr(
            "node",
            "link",
            "ahead_there AS ahead",
            "least(lowest, lowest_there) AS lowest",
            "lowest_there AS label",
        )

    labelled = links.selectExpr("*", "coalesce(link, node) AS ahead", "node AS lowest")
    while True:
        labelled = checkpoint(double_pointers(double_pointers(labelled)))
        if (
            follow_pointer(labelled, "link", "label")
            .filter("label <> label_there")
            .isEmpty()
        ):
            break

    components = labelled.groupBy("label").agg(
        F.expr("min(node) AS first_node"), F.expr("count(*) AS catchment_cells")
    )
    members = graph.look_up(labelled, components, "label")
    return graph.named(
        members, cell="node", top_dropoff="link", catchment="first_node"
    ).select("cell", "top_dropoff", "catchment", "catchment_cells")


def propagate_zone_labels(short_trips: DataFrame, zone_cells: DataFrame) -> DataFrame:
    """Infer a zone for each well-formed cell in ``short_trips`` that has none in the lookup.

    Labels propagate from the known cells one hop per iteration, treating trips as undirected edges.
    A cell takes the zone with the most ``votes`` (trips) among its earliest-labelled neighbours.
    ``round_no`` is the iteration in which it was labelled. Unreachable cells get nulls.
    """
    known_zones = geocoding.resolve_zone_per_cell(zone_cells)
    valid_trips = short_trips.filter(
        is_well_formed_cell_key(F.col(PICKUP_CELL))
        & is_well_formed_cell_key(F.col(DROPOFF_CELL))
    )
    bidirectional_expr = f"""stack(2, {PICKUP_CELL}, pickup_zone, {DROPOFF_CELL}, dropoff_zone,
                             {DROPOFF_CELL}, dropoff_zone, {PICKUP_CELL}, pickup_zone)
                    AS (source, source_zone, target, target_zone)"""
    links = checkpoint(
        geocoding.join_both_ends(valid_trips, known_zones, "left")
        .selectExpr(bidirectional_expr)
        .filter("target_zone IS NULL")
        .groupBy("source", "source_zone", "target")
        .agg(F.expr("count(*) AS trips"))
    )
    unlabelled_nodes = links.selectExpr("target AS node").distinct()
    size = unlabelled_nodes.count()

    def assign_labels(neighbours: DataFrame) -> DataFrame:
        # The earliest iteration takes precedence, so a cell's label never changes once assigned.
        return checkpoint(
            neighbours.groupBy(
                "target",
                F.expr("coalesce(source_zone, zone) AS zone"),
                F.expr("coalesce(step, 0) + 1 AS step"),
            )
            .agg(F.expr("sum(trips) AS votes"))
            .filter("zone IS NOT NULL")
            .groupBy("target")
            .agg(F.expr("min(struct(step, -votes, zone, votes)) AS winner"))
            .selectExpr("target AS node", "winner.zone", "winner.step", "winner.votes")
        )

    with _cache_by_target(links) as edges:
        labels, iteration = (
            assign_labels(edges.selectExpr("*", "NULL AS zone", "NULL AS step")),
            1,
        )
        while not labels.filter(F.col("step") == iteration).isEmpty():
            labels, iteration = (
                assign_labels(_join_source_nodes(edges, labels, size, "left")),
                iteration + 1,
            )

    return unlabelled_nodes.join(labels, "node", "left").toDF(
        "cell", "zone", "round_no", "votes"
    )


def _join_source_nodes(
    edges: DataFrame, nodes: DataFrame, size: int, how: str = "inner"
) -> DataFrame:
    """Join each edge to its source node in ``nodes``, which has at most ``size`` rows."""
    sources = nodes.withColumnRenamed("node", "source")
    return join_lookup(edges, sources, "source", how, lookup_rows=size)


@contextmanager
def _cache_by_target(edges: DataFrame) -> Iterator[DataFrame]:
    num_edges = edges.count()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(parallelism, num_edges // MIN_EDGES_PER_PARTITION)
    num_partitions = max(target_parallelism, num_edges // MAX_EDGES_PER_PARTITION + 1)
    cached = edges.repartition(num_partitions, "target").persist()
    try:
        # Materialize the cache so the planner knows its partitioning and avoids a shuffle.
        cached.count()
        yield cached
    finally:
        cached.unpersist()
