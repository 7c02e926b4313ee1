"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in chain length, and neighbourhood minima use salted aggregation, so
neither long chains nor high-degree nodes become a bottleneck.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from feedloom.operators.groups import with_group_aggregates
from feedloom.session import materialize

# Number of nodes a task holds in memory for partition-local union-find before flushing.
MAX_LOCAL_NODES = 500_000


def connected_components(
    edge_list: DataFrame, local_nodes: int = MAX_LOCAL_NODES
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    while True:
        edges = materialize(edges.where(col("high") != col("low")).distinct())
        # Larger partitions need fewer iterations, so coalesce up to the per-task memory limit.
        edges = edges.coalesce(2 * edges.count() // local_nodes + 1)
        edges = materialize(
            edges.mapInArrow(
                partial(_contract_local_components, local_nodes), edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    return (
        _with_lowest_neighbour(symmetric_edges)
        .where(col("neighbour") > col("node"))
        .select(col("neighbour").alias("high"), least("node", "lowest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbour = col("neighbour")
    lowest = col("lowest")
    high = when(neighbour == lowest, col("node")).otherwise(neighbour)
    directed_edges = _with_lowest_neighbour(edges.toDF("node", "neighbour"))
    return directed_edges.select(high.alias("high"), lowest.alias("low"))


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    aggregates = {"lowest": (F.min, col("neighbour"))}
    return with_group_aggregates(edges, ["node"], aggregates, spread_by=["neighbour"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.where((col("leaf") == 1) & (col("edges") > 1)).isEmpty()


def _contract_local_components(
    local_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's components into stars with union-find to save iterations."""
    parents: dict = {}
    for batch in batches:
        for high, low in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            min_root, max_root = sorted(
                (_find_root(parents, high), _find_root(parents, low))
            )
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= local_nodes:
            yield _build_star_edges(parents, batch.schema)
            parents = {}
    if parents:
        yield _build_star_edges(parents, batch.schema)


def _build_star_edges(parents: dict, schema: pa.Schema) -> pa.RecordBatch:
    roots = [_find_root(parents, node) for node in parents]
    return pa.record_batch([list(parents), roots], schema=schema)


def _find_root(parents: dict, node):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
