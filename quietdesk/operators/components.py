"""Connected components of a graph."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from quietdesk.operators.skew import SkewAwareGroups, attach, get_max_group_rows
from quietdesk.runtime.scratch import checkpoint, materialize
from quietdesk.schemas import STRING, schema


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes in ``edges`` (``account``, ``node``, ``other``) with their component's minimum node.

    Returns ``account``, ``node`` and ``component`` for every node except the minimum itself.
    Edges must not cross accounts. Regular accounts are processed in a single task; hot accounts use an
    iterative distributed algorithm.
    """
    edges = checkpoint(
        edges.filter(col("node") != col("other")).select("account", "node", "other")
    )
    return (
        SkewAwareGroups.of(edges, ["account"])
        .apply(_find_components_per_account, merge_into_stars)
        .union()
    )


def single_graph_components(edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, but for a single graph.

    ``edges`` must be materialized, have only ``node`` and ``other`` columns, and contain no self-loops.
    A graph that fits in one task skips the distributed algorithm, which needs several shuffles per iteration.
    """
    if edges.count() > get_max_group_rows(edges.sparkSession):
        return merge_into_stars(edges)
    output_schema = edges.select("node", col("other").alias("component")).schema
    return materialize(
        edges.repartition(1).groupBy().applyInArrow(_union_find, output_schema),
        "components",
    )


def _find_components_per_account(edges: DataFrame) -> DataFrame:
    def find_components(account_edges: pa.Table) -> pa.Table:
        components = _union_find(account_edges)
        return components.add_column(
            0, "account", pa.repeat(account_edges["account"][0], len(components))
        )

    return edges.groupBy("account").applyInArrow(
        find_components, schema(account=STRING, node=STRING, component=STRING)
    )


def _union_find(edges: pa.Table) -> pa.Table:
    parents: dict[str | int, str | int] = {}

    def find_root(node: str | int) -> str | int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for endpoints in zip(edges["node"].to_pylist(), edges["other"].to_pylist()):
        min_root, max_root = sorted(map(find_root, endpoints))
        if min_root != max_root:
            parents[max_root] = min_root
    nodes = list(parents)
    return pa.table({"node": nodes, "component": [find_root(node) for node in nodes]})


def merge_into_stars(edges: DataFrame) -> DataFrame:
    """Compute connected components without loading a whole component into any one task.

    Returns each ``node`` with its ``component`` (the minimum node), omitting the minimum itself.
    ``edges`` has ``node`` and ``other`` with no self-loops; any extra columns identify separate graphs.
    Large-star and small-star steps alternate until every component is a star around its minimum node.
    The iteration count grows with the logarithm of component size, regardless of diameter (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).
    """
    while True:
        edges = materialize(_small_star(_large_star(edges)), "stars")
        if _is_forest_of_stars(edges):
            return edges.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node_key = _node_key(edges)
    neighbours = edges.unionByName(_with_edge_columns(edges, "other", "node"))
    min_nodes = neighbours.groupBy(*node_key).agg(
        least(F.min("other"), col("node")).alias("least")
    )
    larger_neighbours = attach(
        neighbours.filter(col("other") > col("node")), min_nodes, node_key
    )
    return _with_edge_columns(larger_neighbours, "other", "least").select(
        *edges.columns
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Requires ``node > other``."""
    node_key = _node_key(edges)
    min_nodes = edges.groupBy(*node_key).agg(F.min("other").alias("least"))
    new_source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    smaller_neighbours = attach(edges, min_nodes, node_key).withColumn(
        "moved", new_source
    )
    return (
        _with_edge_columns(smaller_neighbours, "moved", "least")
        .select(*edges.columns)
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    neighbours = edges.unionByName(_with_edge_columns(edges, "other", "node"))
    degrees = neighbours.groupBy(*_node_key(edges)).agg(
        count("*").alias("degree"), F.min("other").alias("least")
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _node_key(edges: DataFrame) -> list[str]:
    return [name for name in edges.columns if name != "other"]


def _with_edge_columns(df: DataFrame, node: str, other: str) -> DataFrame:
    return df.withColumns({"node": col(node), "other": col(other)})
