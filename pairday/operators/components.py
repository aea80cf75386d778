"""Connected components of a graph with string or numeric node IDs.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) turn every component into a star centred on its smallest ID, in a number of steps
logarithmic in the component's size. Between iterations, each task merges the components within its
own partition, which resolves most small components immediately.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, least

from pairday.operators.skew import with_group_aggregates
from pairday.storage import materialize

_ARROW_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to the smallest ID in its component, as ``parent``.

    ``edges`` has the columns ``node`` and ``parent`` and is treated as undirected. The smallest
    node of each component has no row of its own in the result.
    """
    while True:
        edges = edges.select("node", "parent")
        edges = materialize(edges.mapInArrow(_merge_locally, edges.schema.toNullable()))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("parent").alias("node"), col("node").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one neighbour."""
    nodes = (
        edges.union(_reverse_edges(edges))
        .groupBy("node")
        .agg(
            (bool_or(col("parent") < col("node")) & (count("*") > 1)).alias("unsettled")
        )
    )
    return nodes.filter("unsettled").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    aggregates = {"smallest": least("node", F.min("parent"))}
    return with_group_aggregates(edges, ["node"], aggregates, ["parent"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest ID in its neighbourhood."""
    return (
        _with_min_neighbour(edges.union(_reverse_edges(edges)))
        .filter(col("parent") > col("node"))
        .select(col("parent").alias("node"), col("smallest").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest ID among them."""
    return (
        _with_min_neighbour(edges)
        .select(explode(array("node", "parent")).alias("node"), "smallest")
        .withColumnRenamed("smallest", "parent")
        .filter(col("node") != col("parent"))
        .distinct()
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, given edges from ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        min_root = np.minimum(root[src], root[dst])
        np.minimum.at(root, np.maximum(root[src], root[dst]), min_root)
        while (root[root] != root).any():
            root = root[root]
    return root


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with a star forest that has the same connectivity."""
    for chunk in batched(batches, _ARROW_BATCHES_PER_CHUNK):
        endpoints = pa.Table.from_batches(chunk).columns
        ids = (
            pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks).unique().sort()
        )
        src, dst = (pc.index_in(endpoint, ids).to_numpy() for endpoint in endpoints)
        root = local_connected_components(len(ids), src, dst)
        has_parent = root != np.arange(len(ids))
        yield pa.record_batch(
            {"node": ids.filter(has_parent), "parent": ids.take(root[has_parent])}
        )
