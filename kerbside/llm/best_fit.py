"""Best-fit-decreasing bin packing, using a segment tree over remaining capacities.

The tree has a leaf per capacity, not per bin, so finding the best-fit bin takes O(log capacity)
for any number of open bins (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
"""

from collections.abc import Sequence


class CapacityTree:
    """Segment tree of open bins by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size``, if any, and return its ID and remaining capacity."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._bins[remaining] else 0
        while node and self._largest[node] != subtree_max:
            self._largest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._largest[node ^ 1])


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Sizes must be 1 to ``capacity``; ties keep input order."""
    bins: list[list[int]] = []
    tree = CapacityTree(capacity)
    for item_index in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_id, remaining = tree.take(sizes[item_index]) or (len(bins), capacity)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item_index)
        tree.put(bin_id, remaining - sizes[item_index])
    return bins
