"""Connected components using only joins and aggregations.

Alternates large-star and small-star steps, following Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, a chain converges in a logarithmic number of iterations, and no
task needs a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import iterate_until_converged


def find_component_roots(links: DataFrame) -> DataFrame:
    """Given edges (a, b), map each non-root ``node`` to its ``root``, the smallest node in its component."""
    directed_edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return iterate_until_converged(directed_edges, _flatten_stars, "moved").drop(
        "moved"
    )


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _flatten_stars(links: DataFrame) -> DataFrame:
    """Repoint each edge to its root's smallest neighbour, then connect each node's roots to the smallest of them."""
    large_star = null_safe_join(
        links,
        _min_root_per_node(links).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    large_star = large_star.selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )
    small_star = null_safe_join(
        large_star, _min_root_per_node(large_star), ["node"]
    ).selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "moved OR root != lowest AS moved",
    )
    return small_star.groupBy("node", "root").agg(F.max("moved").alias("moved"))
