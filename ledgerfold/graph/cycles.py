"""Find and count directed cycles with equi-joins.

Naive path expansion pairs every sender of a clearing account with every receiver. Two techniques
avoid that. First, accounts are ranked by degree, and a cycle is only searched for from its highest-ranked
account, its *root*, through lower-ranked ones (Chiba and Nishizeki, 1985), so the only walks that cross
a hub start at an even larger hub. Second, the search is bidirectional: outbound and inbound walks grow from
the root until they meet, and from the third step on only their distinct endpoints are extended. Full paths
are reconstructed for the walks that meet. Up to depth five, each such path is a simple cycle.

A *cycles* DataFrame has the book columns, ``hops``, the accounts as ``path`` (starting at the smallest,
in edge direction) and the ``quantities`` of their outgoing edges on the cycle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, bitwise_not, count, expr, sort_array

from ledgerfold.graph.books import (
    VERTEX_KEY,
    join_vertex_attribute,
    explode_endpoints,
    pack_book_key,
    unpack_book_key,
)
from ledgerfold.plans.joins import null_safe_join, union_all, union_with_source
from ledgerfold.plans.ordering import number_rows
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import BY_PRODUCT, DEFAULT_DEPTH, ROUTE

MIN_CYCLE_LENGTH = 3
CYCLE_ORDER = ("hops", "path")

# With one edge per pair of accounts, two cycles shorter than this cannot visit the same set of accounts.
MIN_DUPLICATE_CYCLE_LENGTH = 5


def compute_graph_stats(edges: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Return each book's account count, edge count, maximum degree, and whether it has enough edges for a cycle."""
    degrees = explode_endpoints(edges, by).groupBy(*by, "account").count()
    stats = degrees.groupBy(*by).agg(
        expr("count(1) AS accounts"),
        expr("sum(count) div 2 AS edges"),
        expr("max(count) AS max_degree"),
    )
    return stats.selectExpr("*", f"edges >= {MIN_CYCLE_LENGTH} AS needs_search")


def flag_dead_ends(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag edges of accounts that only send or only receive as ``dead_end``, for books that fit in one task.

    A book's senders and receivers are each hashed into a 64-bit mask. This needs no join and only the shuffle
    by book. It never flags an edge on a cycle, and misses few dead ends in a small book.
    """
    sender_bit, receiver_bit = (
        expr(f"shiftleft(1L, hash({endpoint}))") for endpoint in ROUTE
    )
    book_window = Window.partitionBy(*by)
    intermediary_mask = (
        bit_or(sender_bit)
        .over(book_window)
        .bitwiseAND(bit_or(receiver_bit).over(book_window))
    )
    return edges.withColumn(
        "dead_end",
        sender_bit.bitwiseOR(receiver_bit).bitwiseAND(bitwise_not(intermediary_mask))
        != 0,
    )


def _rank_edge_endpoints(edges: DataFrame, dead_ends: bool = False) -> DataFrame:
    """Return the edges with a ``rank`` for each endpoint: its degree, then an id that is unique across books.

    Accounts that only send or only receive cannot be on a cycle, and are dropped unless ``dead_ends`` is set.
    """
    endpoints = edges.selectExpr(
        "book", "posexplode(array(acc_from, acc_to)) AS (side, account)"
    )
    degrees = endpoints.groupBy(*VERTEX_KEY).agg(
        count("*").alias("count"), expr("min(side) < max(side) AS passes_on")
    )
    degrees = degrees if dead_ends else degrees.filter("passes_on")
    ranks = materialize(
        degrees.selectExpr(
            *VERTEX_KEY, "struct(count, monotonically_increasing_id() AS id) AS rank"
        )
    )
    ranked_edges = join_vertex_attribute(edges, ranks, "rank")
    return materialize(
        ranked_edges.selectExpr(
            "book",
            "from_rank",
            "to_rank",
            "struct(acc_from AS account, quantity) AS hop",
        )
    )


def _enumerate_walks(
    ranked_edges: DataFrame, depth: int, outward: bool
) -> dict[int, DataFrame]:
    """Return the outbound or inbound walks between each ``root`` and ``tip``, keyed by length.

    ``trail`` holds the hops between ``base`` and ``tip`` in edge direction. For up to two steps
    the base is the root. Beyond that it is the tip of a walk that is one step shorter.
    """
    current_rank, next_rank = (
        ("from_rank", "to_rank") if outward else ("to_rank", "from_rank")
    )
    extend_expr = (
        "concat(trail, array(hop))" if outward else "concat(array(hop), trail)"
    )
    next_hops = ranked_edges.selectExpr(
        f"{current_rank}.id AS tip", f"{next_rank} AS next", "hop"
    )
    initial_walks = ranked_edges.filter(f"{current_rank} > {next_rank}").selectExpr(
        "book",
        f"{current_rank} AS top",
        f"{current_rank}.id AS root",
        f"{current_rank}.id AS base",
        f"{next_rank}.id AS tip",
        "array(hop) AS trail",
    )
    walks = {1: initial_walks}
    for length in range(2, (depth + outward) // 2 + 1):
        frontier = walks[length - 1]
        trail_expr = extend_expr
        if length > 2:
            frontier = (
                frontier.select("book", "top", "root", "tip")
                .distinct()
                .selectExpr("*", "tip AS base")
            )
            trail_expr = "array(hop)"
        extended = frontier.join(next_hops, "tip").filter("next < top")
        extended = extended.selectExpr(
            "book", "top", "root", "base", "next.id AS tip", f"{trail_expr} AS trail"
        )
        is_reused = depth > 2 * length - outward
        walks[length] = materialize(extended) if is_reused else extended
    return walks


def _join_walks_into_cycles(
    outbound: dict[int, DataFrame], inbound: dict[int, DataFrame], hops: int
) -> DataFrame:
    outbound_length = (hops + 1) // 2
    inbound_length = hops // 2
    cycles = (
        outbound[outbound_length]
        .selectExpr("book", "root", "tip", "base AS head", "trail")
        .join(
            inbound[inbound_length].selectExpr(
                "root", "tip", "base AS tail", "trail AS more"
            ),
            ["root", "tip"],
        )
        .selectExpr("book", "root", "head", "tail", "concat(trail, more) AS trail")
    )
    for length in range(outbound_length - 1, 1, -1):
        cycles = cycles.join(
            outbound[length].selectExpr("root", "tip AS head", "base", "trail AS more"),
            ["root", "head"],
        )
        cycles = cycles.selectExpr(
            "book", "root", "base AS head", "tail", "concat(more, trail) AS trail"
        )
    for length in range(inbound_length - 1, 1, -1):
        cycles = cycles.join(
            inbound[length].selectExpr("root", "tip AS tail", "base", "trail AS more"),
            ["root", "tail"],
        )
        cycles = cycles.selectExpr(
            "book", "root", "head", "base AS tail", "concat(trail, more) AS trail"
        )
    return cycles.selectExpr(
        "book",
        f"{hops} AS hops",
        "trail.account AS path",
        "trail.quantity AS quantities",
    )


def find_cycles(
    edges: DataFrame, depth: int = DEFAULT_DEPTH, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Return each directed cycle of three to ``depth`` distinct accounts exactly once. Reads ``edges`` twice."""
    if depth < MIN_CYCLE_LENGTH:
        raise ValueError(
            f"A cycle has at least {MIN_CYCLE_LENGTH} accounts, so depth {depth} finds none"
        )
    ranked_edges = _rank_edge_endpoints(pack_book_key(edges, by))
    outbound = _enumerate_walks(ranked_edges, depth, outward=True)
    inbound = _enumerate_walks(ranked_edges, depth, outward=False)
    cycles = union_all(
        _join_walks_into_cycles(outbound, inbound, hops)
        for hops in range(MIN_CYCLE_LENGTH, depth + 1)
    )
    if depth >= 2 * MIN_CYCLE_LENGTH:
        cycles = cycles.filter("size(array_distinct(path)) = hops")
    rotation_exprs = (
        f"slice(concat({name}, {name}), start, hops) AS {name}"
        for name in ("path", "quantities")
    )
    with_start = cycles.selectExpr(
        "*", "int(array_position(path, array_min(path))) AS start"
    )
    return unpack_book_key(with_start.selectExpr("book", "hops", *rotation_exprs))


def dedupe_cycles(cycles: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Deduplicate cycles over the same set of accounts, keeping the one with the smallest path."""
    by_account_set = cycles.groupBy(*by, "hops", sort_array("path"))
    return by_account_set.agg(expr("min(struct(path, quantities)) AS kept")).select(
        *by, "hops", "kept.*"
    )


def find_distinct_cycles(
    edges: DataFrame, depth: int = DEFAULT_DEPTH, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Return the cycles that netting processes: one per set of three to ``depth`` accounts."""
    cycles = find_cycles(edges, depth, by)
    return dedupe_cycles(cycles, by) if depth >= MIN_DUPLICATE_CYCLE_LENGTH else cycles


def rank_cycles(
    cycles: DataFrame, by: Sequence[str] = BY_PRODUCT, output_col: str = "cycle_rank"
) -> DataFrame:
    """Number each book's cycles in processing order: shortest first, then by path."""
    return number_rows(cycles, by, CYCLE_ORDER, output_col)


def explode_cycle_edges(cycles: DataFrame) -> DataFrame:
    """Return one row per edge of each cycle, with the edge's position in the path as ``place``."""
    exploded = cycles.selectExpr("*", "posexplode(path) AS (place, acc_from)")
    return exploded.selectExpr("*", "path[(place + 1) % hops] AS acc_to")


def compute_cycle_bottlenecks(
    cycles: DataFrame, edges: DataFrame, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Return each cycle's minimum quantity in ``edges``, treating a missing edge as 0."""
    cycle_edges = null_safe_join(
        explode_cycle_edges(cycles.select(*by, *CYCLE_ORDER)),
        edges,
        [*by, *ROUTE],
        "left",
    )
    return cycle_edges.groupBy(*by, *CYCLE_ORDER).agg(
        expr("min(coalesce(quantity, 0D)) AS bottleneck")
    )


def count_cycles(edges: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Count each book's edges, 3-cycles and 4-cycles without enumerating the cycles.

    The number of cycles through a root and the opposite account is the product of their outbound and inbound
    walk counts. This is exact and costs no more than the two-step walks, however many cycles there are.
    """
    ranked_edges = _rank_edge_endpoints(pack_book_key(edges, by), dead_ends=True)
    outbound = _enumerate_walks(ranked_edges, depth=3, outward=True)
    inbound = _enumerate_walks(ranked_edges, depth=4, outward=False)
    walks = {
        "one_out": outbound[1],
        "one_back": inbound[1],
        "two_out": outbound[2],
        "two_back": inbound[2],
    }
    count_exprs = (
        expr(f"count_if(source = '{walk_type}') AS {walk_type}") for walk_type in walks
    )
    pair_counts = (
        union_with_source(**walks).groupBy("root", "tip", "book").agg(*count_exprs)
    )
    book_counts = pair_counts.groupBy("book").agg(
        expr("sum(one_out + one_back) AS edges"),
        expr("sum(two_out * one_back) AS cycles_3"),
        expr("sum(two_out * two_back) AS cycles_4"),
    )
    return unpack_book_key(book_counts)
