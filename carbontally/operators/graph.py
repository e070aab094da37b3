"""Connected components and shortest paths over an edge list with the columns ``node`` and ``neighbour``.

Both algorithms run until convergence, with no iteration limit. Each iteration is staged to truncate
lineage, so losing an executor recomputes at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.operators.joins import broadcast_if_small
from carbontally.sources.scratch import stage

_HOPS_PER_STEP = 4


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)",
        *edges.columns[2:],
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = broadcast_if_small(labels.toDF(column, "_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list a ``component``, identified by one of the component's nodes.

    Uses randomized contraction: each iteration rehashes the nodes and merges each into the lowest-hashed member
    of its neighbourhood. This removes a constant fraction of the nodes regardless of topology (Boegeholz et al.,
    "In-database connected component analysis", 2020). A path of n nodes takes about log n iterations.
    """
    label_mappings = []
    remaining_edges = stage(edges.select("node", "neighbour"))
    while not label_mappings or not remaining_edges.isEmpty():
        rank_exprs = [
            f"struct(xxhash64({endpoint}, {len(label_mappings)}) AS rank, {endpoint} AS name)"
            for endpoint in ("node", "neighbour")
        ]
        representative = F.expr(
            f"min(least({', '.join(rank_exprs)})).name AS component"
        )
        labels = stage(
            to_bidirectional_edges(remaining_edges).groupBy("node").agg(representative)
        )
        label_mappings.append(labels)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(remaining_edges, "node", labels), "neighbour", labels
        ).filter("node != neighbour")
        remaining_edges = stage(
            contracted_edges.selectExpr(
                "least(node, neighbour) AS node",
                "greatest(node, neighbour) AS neighbour",
            ).distinct()
        )

    components = label_mappings.pop()
    while label_mappings:
        components = _relabel_nodes(label_mappings.pop(), "component", components)
    return components


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the paths flagged ``improved`` by one hop, and keep the shortest per origin and node."""
    return (
        paths.join(edges, F.expr("node = _from AND improved"), "left")
        .selectExpr(
            "origin",
            "stack(2, node, length, NULL, _to, NULL, length + _step) AS (node, length, offered)",
        )
        .filter("node IS NOT NULL")
        .groupBy("origin", "node")
        .agg(
            F.expr("least(min(length), min(offered)) AS length"),
            F.expr(
                "coalesce(min(offered) < min(length), min(length) IS NULL) AS improved"
            ),
        )
    )


def shortest_paths(edges: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Return the shortest path ``length`` from each ``origin`` to every other reachable ``node``.

    Edges are undirected and must have a non-negative ``length``. They are relaxed until no path
    improves (Bellman-Ford).
    """
    directed_edges = stage(
        to_bidirectional_edges(edges.select("node", "neighbour", "length"))
    )
    outgoing_edges = broadcast_if_small(directed_edges.toDF("_from", "_to", "_step"))
    paths = (
        directed_edges.filter(F.col("node").isin(*origins))
        .selectExpr("node AS origin", "node")
        .distinct()
    )
    paths = paths.selectExpr("*", "0D AS length", "TRUE AS improved")
    while not paths.filter("improved").isEmpty():
        for _ in range(_HOPS_PER_STEP):
            paths = _relax_edges(paths, outgoing_edges)
        paths = stage(paths)
    return paths.filter("node != origin").drop("improved")
