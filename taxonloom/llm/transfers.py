"""Plan the byte transfers that rebalance shards by solving a minimum-cost flow problem."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple

_MOVE_COST, _CROSS_SITE_COST = 1, 1


class Arc(NamedTuple):
    """A directed edge in a flow network, with a ``capacity`` and a per-unit ``cost``."""

    capacity: int
    cost: int = 0


class Transfer(NamedTuple):
    """A transfer of ``n_bytes`` from shard ``source`` to shard ``target``."""

    source: int
    target: int
    n_bytes: int


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    sites: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Return transfers that bring every shard within its new capacity, moving the fewest bytes.

    Shards are identified by their index in both lists, and those with no entry in ``capacities``
    are drained. Ties between plans are broken by minimising the bytes sent between ``sites``.
    Shards are connected through one hub per site, so the network size is linear in the shard count.
    """
    total, site_of = sum(sizes), (sites or {}).get
    if min(capacities, default=0) < 0 or sum(capacities) < total:
        raise ValueError(
            f"the capacities must not be negative, and must hold {total} bytes"
        )
    arcs = {}
    for shard, size in enumerate(sizes):
        arcs["start", ("old", shard)] = Arc(size)
        arcs[("old", shard), ("new", shard)] = Arc(size)
        arcs[("old", shard), ("hub", site_of(shard))] = Arc(size, _MOVE_COST)
        arcs[("hub", site_of(shard)), "backbone"] = Arc(total, _CROSS_SITE_COST)
    for shard, capacity in enumerate(capacities):
        arcs["backbone", ("hub", site_of(shard))] = Arc(total)
        arcs[("hub", site_of(shard)), ("new", shard)] = Arc(capacity)
        arcs[("new", shard), "end"] = Arc(capacity)
    flows = min_cost_flow(arcs, "start", "end")

    senders = defaultdict(deque)
    receivers = defaultdict(deque)
    for shard in range(len(sizes)):
        senders[site_of(shard)].append(
            (shard, flows[("old", shard), ("hub", site_of(shard))])
        )
    for shard in range(len(capacities)):
        receivers[site_of(shard)].append(
            (shard, flows[("hub", site_of(shard)), ("new", shard)])
        )
    intra_site = [
        t for site in senders for t in _match_transfers(senders[site], receivers[site])
    ]
    unmatched = (
        deque(item for queue in queues.values() for item in queue)
        for queues in (senders, receivers)
    )
    return [*intra_site, *_match_transfers(*unmatched)]


def min_cost_flow(
    arcs: Mapping[tuple[Hashable, Hashable], Arc], source: Hashable, sink: Hashable
) -> dict[tuple[Hashable, Hashable], int]:
    """Return the flow on each arc in a minimum-cost maximum flow, using successive shortest paths.

    Each phase saturates all paths of minimum cost and length, so networks with few distinct costs
    need few phases. In the residual network, arc 2i is input arc i and arc 2i + 1 is its reverse.
    """
    heads = [node for tail, head in arcs for node in (head, tail)]
    residual = [capacity for arc in arcs.values() for capacity in (arc.capacity, 0)]
    costs = [cost for arc in arcs.values() for cost in (arc.cost, -arc.cost)]
    outgoing = defaultdict(list)
    for arc in reversed(range(len(heads))):
        outgoing[heads[arc ^ 1]].append(arc)

    def distance_via(arc: int) -> tuple[int, int]:
        cost, n_arcs = distances[heads[arc ^ 1]]
        return cost + costs[arc], n_arcs + 1

    while True:
        distances, frontier = {source: (0, 0)}, [source]
        while frontier:
            arcs_to_relax = [
                arc for node in set(frontier) for arc in outgoing[node] if residual[arc]
            ]
            frontier = []
            for arc in arcs_to_relax:
                if (
                    heads[arc] not in distances
                    or distance_via(arc) < distances[heads[arc]]
                ):
                    distances[heads[arc]] = distance_via(arc)
                    frontier.append(heads[arc])
        if sink not in distances:
            return dict(zip(arcs, residual[1::2]))
        admissible_arcs = {
            node: [
                a
                for a in outgoing[node]
                if residual[a] and distance_via(a) == distances[heads[a]]
            ]
            for node in distances
        }
        _push_blocking_flow(admissible_arcs, heads, residual, source, sink)


def _push_blocking_flow(
    outgoing: dict[Hashable, list[int]],
    heads: list[Hashable],
    residual: list[int],
    source: Hashable,
    sink: Hashable,
) -> None:
    """Push flow through an acyclic subgraph until every source-sink path has a saturated arc."""
    path: list[int] = []
    while outgoing[source]:
        node = heads[path[-1]] if path else source
        if node == sink:
            bottleneck = min(residual[arc] for arc in path)
            while path:
                residual[path[-1]] -= bottleneck
                residual[path.pop() ^ 1] += bottleneck
        elif not outgoing[node]:
            outgoing[heads[path.pop() ^ 1]].pop()
        elif residual[outgoing[node][-1]]:
            path.append(outgoing[node][-1])
        else:
            outgoing[node].pop()


def _match_transfers(senders: deque, receivers: deque) -> Iterator[Transfer]:
    """Greedily match two queues of (shard, byte count) pairs until either is empty."""
    while senders and receivers:
        (source, supply), (target, demand) = senders.popleft(), receivers.popleft()
        if n_bytes := min(supply, demand):
            yield Transfer(source, target, n_bytes)
        if supply > n_bytes:
            senders.appendleft((source, supply - n_bytes))
        if demand > n_bytes:
            receivers.appendleft((target, demand - n_bytes))
