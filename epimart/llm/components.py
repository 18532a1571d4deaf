"""Distributed connected components, without collecting the edges on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import columns_to_numpy
from epimart.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"

_LINKS_IN_MEMORY = 1 << 20


def contract_to_stars(links: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array so that each node points to the smallest id in its component.

    Components are preserved, and one with n nodes is reduced to n - 1 edges regardless of density.
    The returned edges are sorted by node.
    """
    ids, endpoints = np.unique(links.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(ids))
    return np.stack([ids[is_leaf], ids[root[is_leaf]]])


def edges_to_batch(links: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x N edge array to a record batch with `EDGE_SCHEMA`."""
    return pa.record_batch({"node": links[0], "root": links[1]})


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest id in its component. Roots themselves are omitted.

    `links` must match `EDGE_SCHEMA`; edge direction does not matter. Tasks that generate edges
    should reduce them with `contract_to_stars`, so that each emits at most one edge per node.

    Two steps alternate until every component is a star (Kiveris et al., 2014): small-star merges a
    node's smaller neighbours, and large-star links its larger neighbours to its smallest. The first
    step also merges other connected nodes in the same task, and neither step increases the edge
    count. Each iteration is materialized to shared storage, so losing an executor only requires
    recomputing part of one iteration.
    """
    node, root = F.col("node"), F.col("root")
    links = links.select(
        F.greatest(node, root).alias("node"), F.least(node, root).alias("root")
    )
    while True:
        partitioned_df = links.repartition("node").sortWithinPartitions("node")
        links = materialize(
            partitioned_df.mapInArrow(_contract_partition, EDGE_SCHEMA), "links"
        )
        inner_nodes_df = materialize(_find_inner_nodes(links), "inner-nodes")
        if inner_nodes_df.isEmpty():
            return links
        joined_df = links.join(inner_nodes_df, "root", "left")
        links = joined_df.select("node", F.coalesce("above", "root").alias("root"))


def _find_inner_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that are neither the root nor a leaf of a star, with their smallest neighbour."""
    parents_df = links.select(F.col("node").alias("root"), F.col("root").alias("above"))
    endpoints_df = parents_df.unionByName(
        links.select("root"), allowMissingColumns=True
    )
    degrees_df = endpoints_df.groupBy("root").agg(
        F.min("above").alias("above"), F.count("*").alias("degree")
    )
    return degrees_df.filter(F.isnotnull("above") & (F.col("degree") > 1)).drop(
        "degree"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = [np.empty((2, 0), np.int64)]
    for batch in batches:
        buffer.append(np.stack(columns_to_numpy(batch, "node", "root")))
        if sum(edges.shape[1] for edges in buffer) >= _LINKS_IN_MEMORY:
            stars = contract_to_stars(np.hstack(buffer))
            yield edges_to_batch(stars[:, :-1])
            # Keep the last node buffered, as it may have more neighbours in the next batch.
            buffer = [stars[:, -1:]]
    yield edges_to_batch(contract_to_stars(np.hstack(buffer)))
