"""Graph analysis jobs, with cells as vertices and the trips between them as edges."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import cell_graph
from kerbside.operators.cell_graph import CellGraph
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules


def cell_flow_rank(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the PageRank of each cell in the trip graph."""
    inputs = TripInputs(spark, data_dir, rules)
    return cell_graph.compute_pagerank(CellGraph.of(inputs.capped(), inputs.zone_cells))


def shortest_distance_from_hub(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate road distances from the busiest cell using shortest paths in the trip graph."""
    inputs = TripInputs(spark, data_dir, rules)
    return cell_graph.compute_distances_from_hub(
        CellGraph.of(inputs.capped(), inputs.zone_cells)
    )


def cell_catchments(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Group cells into catchment areas connected by their most frequent short trips."""
    inputs = TripInputs(spark, data_dir, rules)
    short_trips = cell_graph.filter_short_trips(inputs.capped())
    return cell_graph.find_catchments(CellGraph.of(short_trips, inputs.zone_cells))


def infer_unmatched_cell_zones(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Infer zones for unmatched cells by label propagation over short trips."""
    inputs = TripInputs(spark, data_dir, rules)
    return cell_graph.propagate_zone_labels(
        cell_graph.filter_short_trips(inputs.capped()), inputs.zone_cells
    )
