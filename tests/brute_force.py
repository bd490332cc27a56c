"""Brute-force Python reference implementations of operators that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def components(
    nodes: Iterable[int], memberships: Iterable[tuple[int, Hashable]]
) -> list[tuple[int, int, int]]:
    """Return each node with its connected component's minimum node and size. Nodes sharing a group are connected."""
    groups_by_node = defaultdict(set)
    nodes_by_group = defaultdict(set)
    for node, group in memberships:
        groups_by_node[node].add(group)
        nodes_by_group[group].add(node)
    result, visited = [], set()
    for start in nodes:
        if start in visited:
            continue
        component, frontier = {start}, [start]
        while frontier:
            for group in groups_by_node[frontier.pop()]:
                new_nodes = nodes_by_group.pop(group, set()) - component
                component |= new_nodes
                frontier += new_nodes
        visited |= component
        component_id = min(component)
        result += [(node, component_id, len(component)) for node in component]
    return result


def nulls_lowest(values: Iterable) -> tuple:
    """Return a nulls-first sort key for a row of nullable values."""
    return tuple((value is not None, value or 0) for value in values)
