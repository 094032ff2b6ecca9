"""Brute-force reference implementations of the library, using exact fractions and independent parsers."""

import json
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from xml.dom import minidom
from xml.parsers.expat import ExpatError

DUST = Fraction(1, 10**10)
FIELDS = ["ProductId", "PortfolioNumber", "Quantity", "Side", "TransferId"]


def to_fraction(quantity: float | None) -> Fraction:
    return (
        Fraction(repr(quantity))
        if quantity is not None and math.isfinite(quantity)
        else Fraction(0)
    )


def random_flows(
    seed: int, books: int, accounts: int, rows: int, decimals: int = 2, largest: int = 9
) -> list[tuple]:
    """Generate ``rows`` random flows per book. The first book has a null product."""
    rng = random.Random(seed)
    account_ids = [f"A{i}" for i in range(accounts)]
    return [
        (
            f"P{book}" if book else None,
            *rng.sample(account_ids, 2),
            round(rng.uniform(1, largest), decimals),
        )
        for book in range(books)
        for _ in range(rows)
    ]


def edges(flows) -> dict[tuple, Fraction]:
    route_totals = Counter()
    for product, sender, receiver, quantity in flows:
        if None not in (sender, receiver) and sender != receiver:
            route_totals[product, sender, receiver] += to_fraction(quantity)
    gross_totals = Counter(
        {route: total for route, total in route_totals.items() if total > DUST}
    )
    net_totals = {
        (p, a, b): total - gross_totals[p, b, a]
        for (p, a, b), total in gross_totals.items()
    }
    return {route: total for route, total in net_totals.items() if total > DUST}


def as_rows(quantities: dict[tuple, Fraction]) -> list[tuple]:
    return [
        (*route, float(quantity))
        for route, quantity in quantities.items()
        if quantity > DUST
    ]


def cycle_routes(product, path) -> list[tuple]:
    return [
        (product, account, path[(i + 1) % len(path)]) for i, account in enumerate(path)
    ]


def cycles(routes, depth: int) -> list[tuple]:
    """Return ``(product, path)`` for every cycle of up to ``depth`` hops, in traversal order."""
    receivers = defaultdict(list)
    for product, sender, receiver in routes:
        receivers[product, sender].append(receiver)
    result, paths = [], [(product, [account]) for product, account in receivers]
    for _ in range(depth):
        result += sorted(
            ((p, path) for p, path in paths if (p, path[-1], path[0]) in routes),
            key=lambda c: c[1],
        )
        paths = [
            (p, [*path, n])
            for p, path in paths
            for n in receivers[p, path[-1]]
            if n > path[0] and n not in path
        ]
    return result


def drain(flows, depth: int = 3) -> tuple[list[tuple], list[tuple]]:
    """Return the netted flows and a ``(product, hops, path, drained, step)`` log entry per canceled cycle."""
    remaining = edges(flows)
    visited = set()
    log = []
    steps = Counter()
    for product, path in cycles(remaining, depth):
        amount = min(remaining[route] for route in cycle_routes(product, path))
        if (product, frozenset(path)) not in visited and amount > DUST:
            steps[product] += 1
            log.append((product, len(path), path, float(amount), steps[product]))
            for route in cycle_routes(product, path):
                remaining[route] -= amount
        visited.add((product, frozenset(path)))
    return as_rows(remaining), log


def net(flows, depth: int = 3) -> list[tuple]:
    return drain(flows, depth)[0]


def balances(flows) -> Counter:
    totals = Counter()
    for product, sender, receiver, quantity in flows:
        totals[product, sender] -= to_fraction(quantity)
        totals[product, receiver] += to_fraction(quantity)
    return Counter(
        {
            key: total
            for key, total in totals.items()
            if key[1] is not None and abs(total) > DUST
        }
    )


def mismatches(before, after) -> int:
    old, new = balances(before), balances(after)
    return sum(abs(old[key] - new[key]) > 100 * DUST for key in {*old, *new})


def distances(routes) -> dict[tuple, dict[str, int]]:
    """Return the minimum hop count from each ``(product, account)`` to every reachable account, including itself."""
    hops = {
        (p, account): {account: 0} for p, *endpoints in routes for account in endpoints
    }
    changed = True
    while changed:
        changed = False
        for product, sender, receiver in routes:
            for account, distance in list(hops[product, receiver].items()):
                if distance + 1 < hops[product, sender].get(account, math.inf):
                    hops[product, sender][account] = distance + 1
                    changed = True
    return hops


def has_negative_cost_cycle(capacity: dict[tuple, Fraction], plan) -> bool:
    """Return whether the plan's residual graph has a negative-cost cycle, which is true unless the plan is optimal."""
    planned = Counter(
        {tuple(route): to_fraction(quantity) for *route, quantity in plan}
    )
    residual_edges = [
        ((p, a), (p, b), 1)
        for (p, a, b), cap in capacity.items()
        if cap - planned[p, a, b] > DUST
    ]
    residual_edges += [((p, b), (p, a), -1) for p, a, b in planned]
    cost = Counter()
    for _ in range(len({node for edge in residual_edges for node in edge[:2]}) + 1):
        updates = [
            (dst, cost[src] + weight)
            for src, dst, weight in residual_edges
            if cost[src] + weight < cost[dst]
        ]
        if not updates:
            return False
        for dst, new_cost in updates:
            cost[dst] = min(cost[dst], new_cost)
    return True


def fewest_transfers(amounts: list[Fraction]) -> int:
    if not amounts:
        return 0
    first, *rest = amounts
    return min(
        size
        + fewest_transfers([amount for i, amount in enumerate(rest) if i not in subset])
        for size in range(1, len(amounts))
        for subset in combinations(range(len(rest)), size)
        if first + sum(rest[i] for i in subset) == 0
    )


def number(text: str | None) -> float | None:
    try:
        return float(text) if text.strip().isascii() and "_" not in text else None
    except (ValueError, AttributeError):
        return None


def parse_finite_number(text: str | None) -> float | None:
    value = number(text)
    return value if value is not None and math.isfinite(value) else None


def parse_xml_legs(document: str) -> list[dict] | None:
    """Parse each leg into a dict of element name to text. Return None if the document is malformed."""

    def find_children(parent, name):
        return [
            node
            for node in parent.childNodes
            if node.nodeType == node.ELEMENT_NODE and node.tagName == name
        ]

    def get_leading_text(element) -> str:
        text = ""
        for node in element.childNodes:
            if node.nodeType == node.ELEMENT_NODE:
                break
            text += (
                node.data
                if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
                else ""
            )
        return text

    try:
        root = minidom.parseString(document).documentElement
    except ExpatError:
        return None
    return [
        {
            name: get_leading_text(elements[0])
            for name in FIELDS
            if (elements := find_children(leg, name))
        }
        for leg in find_children(root, "Transfer")
    ]


def leg_faults(legs: list[dict]) -> list[tuple]:
    """Return ``(leg_index, field, fault, found_text)`` for each error, in the order pedantic validation finds them."""
    errors = []
    for index, leg in enumerate(legs):
        errors += [
            (index, name, "empty" if name in leg else "missing", None)
            for name in FIELDS
            if not leg.get(name)
        ]
        if leg.get("Quantity") and number(leg["Quantity"]) is None:
            errors.append((index, "Quantity", "not_number", leg["Quantity"]))
        if leg.get("Side") and leg["Side"] not in ("BUY", "SELL"):
            errors.append((index, "Side", "bad_side", leg["Side"]))
    return errors


def parse_json_map(document: str) -> tuple[str, dict]:
    """Return the parse status and the account mapping, with non-string values replaced by None."""
    try:
        value = json.loads(document, parse_int=len, parse_constant=int)
    except ValueError:
        return "malformed", {}
    if not isinstance(value, dict):
        return "not_object", {}
    return "ok" if value else "empty", {
        key: item if isinstance(item, str) else None for key, item in value.items()
    }


def pair(legs: list[dict], accounts: dict) -> list[tuple]:
    """Pair XML legs, in input order, into ``(transfer_id, product_id, pair_count, acc_from, acc_to, quantity)``."""
    groups = defaultdict(list)
    for leg in legs:
        groups[leg["TransferId"] or None, leg["ProductId"] or None].append(leg)

    def get_account(group, side):
        return next(
            (
                accounts.get(leg["PortfolioNumber"] or None)
                for leg in group
                if leg["Side"] == side
            ),
            None,
        )

    return [
        (
            *key,
            len({leg["Side"] for leg in g}),
            get_account(g, "SELL"),
            get_account(g, "BUY"),
            parse_finite_number(g[0]["Quantity"]),
        )
        for key, g in groups.items()
    ]


def to_flows(transfers) -> list[tuple]:
    return [(product, *flow) for _, product, _, *flow in transfers]
