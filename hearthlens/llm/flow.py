"""Allocate a data mix's per-source quotas across membership patterns. All state is model-sized, not data-sized."""

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from fractions import Fraction

Source = str | None


def allocate_capped_quotas(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each quota and redistributing the excess among the remaining sources."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    quotas = dict.fromkeys(caps, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        quota = min(
            remaining * positive_weights[source] / remaining_weight, caps[source]
        )
        quotas[source] = float(quota)
        remaining = remaining - quota
        remaining_weight = remaining_weight - positive_weights[source]
    return quotas


class _FlowNetwork:
    """A bipartite flow network from membership patterns to their sources, with each source capped at its quota."""

    def __init__(
        self, patterns: Sequence[Sequence[Source]], quotas: Mapping[Source, int]
    ):
        self.flows = [dict.fromkeys(sources, 0) for sources in patterns]
        self._unmet = dict(quotas)
        self._suppliers: dict[Source, list[int]] = defaultdict(list)
        self._blocked: set[int] = set()
        for pattern, sources in enumerate(patterns):
            for source in sources:
                self._suppliers[source].append(pattern)

    def _path(self, start: int) -> list[tuple[int, Source]]:
        """Find an augmenting path by BFS and return its forward arcs, from a source with unmet quota back to ``start``.

        Augmenting reduces the flow from each arc's pattern to the next arc's source.
        """
        parent_arcs: dict[int, tuple[int, Source] | None] = {start: None}
        visited: set[Source] = set()
        queue = deque([start])
        while queue:
            pattern = queue.popleft()
            for source in (s for s in self.flows[pattern] if s not in visited):
                if self._unmet[source]:
                    path = [(pattern, source)]
                    while arc := parent_arcs[path[-1][0]]:
                        path.append(arc)
                    return path
                visited.add(source)
                for supplier in self._suppliers[source]:
                    if (
                        supplier not in parent_arcs
                        and supplier not in self._blocked
                        and self.flows[supplier][source]
                    ):
                        parent_arcs[supplier] = (pattern, source)
                        queue.append(supplier)
        self._blocked.update(parent_arcs)
        return []

    def push(self, start: int, amount: int) -> None:
        """Push up to ``amount`` more flow from pattern ``start``, rerouting other patterns' flow to free capacity."""
        while amount and start not in self._blocked and (path := self._path(start)):
            backward_arcs = [
                (pattern, source)
                for (pattern, _), (_, source) in zip(path, path[1:], strict=False)
            ]
            end = path[0][1]
            bottleneck = min(
                amount,
                self._unmet[end],
                *(self.flows[pattern][source] for pattern, source in backward_arcs),
            )
            for arcs, delta in ((path, bottleneck), (backward_arcs, -bottleneck)):
                for pattern, source in arcs:
                    self.flows[pattern][source] += delta
            self._unmet[end] -= bottleneck
            amount -= bottleneck


def min_cost_flows(
    patterns: Sequence[Sequence[Source]],
    sizes: Sequence[int],
    quotas: Mapping[Source, int],
    max_repeats: int,
    arcs_per_repeat: int = 8,
) -> list[dict[Source, int]]:
    """Return each pattern's flow to its sources, meeting as much of the quotas as possible at minimum cost.

    A pattern's capacity is split into parallel arcs, ``arcs_per_repeat`` for each pass over its documents. Each
    arc costs more than the previous one, which makes the repetition cost convex. No other arc has a cost, so
    any augmenting path that starts with the cheapest remaining arc is a cheapest path. Filling the arcs in order is
    therefore the successive shortest path algorithm, and is optimal for any increasing costs.
    """
    network = _FlowNetwork(patterns, quotas)
    for arc in range(max_repeats * arcs_per_repeat):
        for pattern, size in enumerate(sizes):
            network.push(
                pattern,
                size * (arc + 1) // arcs_per_repeat - size * arc // arcs_per_repeat,
            )
    return network.flows
