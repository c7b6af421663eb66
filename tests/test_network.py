"""Tests comparing the graph jobs with pure-Python reference implementations."""

import heapq
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from kerbside.plans import network
from tests.support import assert_rows_equal, listing, select, trip, write_inputs

LISTED_TRIPS_SQL = """
    SELECT pickup_h3_index, dropoff_h3_index, trip_distance FROM capped
    WHERE pickup_h3_index IN (SELECT cell FROM listings)
      AND dropoff_h3_index IN (SELECT cell FROM listings)"""

WELL_FORMED_HOPS_SQL = """
    SELECT pickup_h3_index AS a, dropoff_h3_index AS b FROM capped
    WHERE trip_distance <= 1 AND a <> b
      AND regexp_full_match(a, '[0-9a-f]{15}') AND regexp_full_match(b, '[0-9a-f]{15}')"""


@pytest.fixture(scope="module")
def chains(tmp_path_factory):
    """Write a graph with a long path, a costly shortcut, a cycle with a tail and unlisted cells."""
    path = [trip(start=n, end=n + 1, miles=0.5) for n in range(1, 24)]
    shortcut = [trip(start=1, end=20, miles=60.0)] * 2
    cycle = [trip(start=40 + n, end=40 + (n + 1) % 11, miles=1.0) for n in range(11)]
    tail = [trip(start=30, end=45, miles=0.2)]
    unlisted = [trip(start=n + 1, end=n, miles=0.3) for n in range(59, 72)]
    disconnected = [trip(start=80, end=81, miles=0.3)]
    tied = [trip(start=90, end=3, miles=0.3), trip(start=2, end=90, miles=0.3)]
    return write_inputs(
        tmp_path_factory.mktemp("chains"),
        trips=path + shortcut + cycle + tail + unlisted + disconnected + tied,
        zone_cells=[listing(n, f"Zone {n}") for n in range(1, 60)],
    )


@pytest.fixture(params=["sample_data", "odd_data", "no_data", "chains"])
def city(request):
    return request.getfixturevalue(request.param)


def test_flow_rank_matches_twenty_pagerank_iterations(spark, city):
    edges = [(src, dst) for src, dst, _ in select(city, LISTED_TRIPS_SQL)]
    pickups = Counter(src for src, _ in edges)
    dropoffs = Counter(dst for _, dst in edges)
    cells = pickups.keys() | dropoffs.keys()
    scores = {cell: 1 / len(cells) for cell in cells}
    for _ in range(20):
        dangling_mass = sum(scores[cell] for cell in cells - pickups.keys())
        contributions = {cell: dangling_mass / len(cells) for cell in cells}
        for src, dst in edges:
            contributions[dst] += scores[src] / pickups[src]
        scores = {
            cell: 0.15 / len(cells) + 0.85 * contributions[cell] for cell in cells
        }

    expected = [(cell, dropoffs[cell], scores[cell]) for cell in cells]
    assert_rows_equal(network.cell_flow_rank(spark, city), expected)


def test_distances_from_hub_match_dijkstra(spark, city):
    pickups = Counter()
    edge_miles = defaultdict(lambda: defaultdict(list))
    for src, dst, miles in select(city, LISTED_TRIPS_SQL):
        pickups[src] += 1
        if src != dst:
            edge_miles[src][dst].append(miles)
    hub = min(pickups, key=lambda cell: (-pickups[cell], cell), default=None)
    shortest_miles = {}
    queue = [(0.0, hub)] if hub else []
    while queue:
        distance, cell = heapq.heappop(queue)
        if cell not in shortest_miles:
            shortest_miles[cell] = distance
            for dst, miles in edge_miles[cell].items():
                heapq.heappush(queue, (distance + fmean(miles), dst))

    direct_miles = {dst: fmean(miles) for dst, miles in edge_miles[hub].items()}
    expected = [
        (cell, distance, direct_miles.get(cell))
        for cell, distance in shortest_miles.items()
    ]
    assert_rows_equal(network.shortest_distance_from_hub(spark, city), expected)


def test_catchments_match_connected_components_of_top_edges(spark, city):
    edge_counts = defaultdict(Counter)
    for src, dst, miles in select(city, LISTED_TRIPS_SQL):
        if miles <= 1 and src != dst:
            edge_counts[src][dst] += 1
    top_edges = {
        src: min((-n, dst) for dst, n in counts.items())[1]
        for src, counts in edge_counts.items()
    }
    components = {cell: {cell} for edge in top_edges.items() for cell in edge}
    for src, dst in top_edges.items():
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    expected = [
        (cell, top_edges.get(cell), min(cells), len(cells))
        for cell, cells in components.items()
    ]
    assert_rows_equal(network.cell_catchments(spark, city), expected)


def test_zone_labels_propagate_one_hop_per_iteration(spark, city):
    neighbours = defaultdict(list)
    for src, dst in select(city, WELL_FORMED_HOPS_SQL):
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    zones = dict(select(city, "FROM cell_zones"))
    expected, iteration, new_labels = [], 0, True
    while new_labels:
        iteration, new_labels = iteration + 1, {}
        for cell in neighbours.keys() - zones.keys():
            if votes := Counter(
                zones[other] for other in neighbours[cell] if other in zones
            ):
                new_labels[cell] = min((-count, zone) for zone, count in votes.items())[
                    1
                ]
                expected.append(
                    (cell, new_labels[cell], iteration, votes[new_labels[cell]])
                )
        zones |= new_labels
    expected += [(cell, None, None, None) for cell in neighbours.keys() - zones.keys()]

    assert_rows_equal(network.infer_unmatched_cell_zones(spark, city), expected)
