"""In-memory traversals of one book's edges within a task. All are iterative, so no recursion limit applies."""

from collections.abc import Iterable, Iterator

Neighbours = dict[str, list[str]]


def build_adjacency_lists(edges: Iterable[tuple]) -> tuple[Neighbours, Neighbours]:
    """Build the outgoing (receivers) and incoming (senders) adjacency lists for every account."""
    receivers: Neighbours = {}
    senders: Neighbours = {}
    for sender, receiver, *_ in edges:
        receivers.setdefault(sender, []).append(receiver)
        senders.setdefault(receiver, []).append(sender)
        receivers.setdefault(receiver, [])
        senders.setdefault(sender, [])
    return receivers, senders


def breadth_first_search(
    start: str, neighbours: Neighbours, visited: set[str]
) -> dict[str, int]:
    """Return the distance to each account reachable from ``start``, skipping ``visited`` and updating it in place."""
    visited.add(start)
    distances, queue = {start: 0}, [start]
    for account in queue:
        for neighbour in neighbours[account]:
            if neighbour not in visited:
                visited.add(neighbour)
                distances[neighbour] = distances[account] + 1
                queue.append(neighbour)
    return distances


def find_strong_components(
    receivers: Neighbours, senders: Neighbours
) -> Iterator[list[str]]:
    """Yield the strongly connected components in topological order (Kosaraju's algorithm)."""
    postorder, visited = [], set()
    stack = [(None, iter(receivers))]
    while stack:
        next_account = next(
            (neighbour for neighbour in stack[-1][1] if neighbour not in visited), None
        )
        if next_account is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_account)
            stack.append((next_account, iter(receivers[next_account])))
    assigned: set[str] = set()
    for account in reversed(postorder[:-1]):
        if account not in assigned:
            yield list(breadth_first_search(account, senders, assigned))


def assign_component_ids(edges: Iterable[tuple]) -> dict[str, str]:
    """Map each account to the smallest account in its strongly connected component."""
    component_ids: dict[str, str] = {}
    for component in find_strong_components(*build_adjacency_lists(edges)):
        component_ids.update(dict.fromkeys(component, min(component)))
    return component_ids
