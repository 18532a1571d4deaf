"""Near-duplicate embedding detection using a spill forest, cosine checks and connected components.

Candidate pairs are never shuffled. Each leaf emits the link count of every member, plus star edges
that preserve connectivity. Three optimizations keep large duplicate groups cheap without dropping
any links:

- Identical vectors are deduplicated into a single point with a copy count.
- Points within half the threshold angle of an oversized leaf's centre all link to each other, by
  the triangle inequality. Links within such a *clique* are derived from its size, and its members
  are only compared with points outside it.
- The remaining comparisons in an oversized leaf are split into tiles across multiple tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import columns_to_numpy, rebatch_by_group
from epimart.llm.components import connected_components, contract_to_stars
from epimart.llm.spill_forest import (
    NODE_KEY,
    ForestConfig,
    dot,
    build_forest,
    unit_vectors,
)
from epimart.llm.tiles import assign_tiles
from epimart.sources.scratch import materialize

# Prevents floating-point error from including a point that lies just outside a clique.
_CLIQUE_TOLERANCE = 1e-9
_NO_CLIQUE = 0


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    forest: ForestConfig = ForestConfig(),
    tile_size: int = 1024,
) -> DataFrame:
    """Link same-label vectors with cosine similarity >= `threshold` into connected components.

    Reads `vec_id`, `embedding` and `label`; other columns are ignored. Returns one row per input
    row with `vec_id`, `n_links` (the number of directly linked rows), `component_id` (the smallest
    id in the component) and `kept` (whether `vec_id` equals `component_id`). There are no false
    positives; `forest` controls recall.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite
    element, or has a null label. Vectors of different dimensions are never linked. Duplicate rows
    are treated like any other identical vectors, and rows with the same id share a component. A
    row with a null id has no links, has a null `component_id` and is not kept. Empty input returns
    an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = _with_digests(embeddings)
    points = _deduplicate_points(rows)
    assignments, oversized_leaves = build_forest(points, threshold, forest)
    cliques = _find_cliques(oversized_leaves, threshold)

    tiles = assign_tiles(
        _get_leaf_members(points, assignments, cliques), NODE_KEY, "point", tile_size
    )
    edges = tiles.mapInArrow(
        partial(_verify_candidates, threshold),
        "point long, node long, root long, links long",
    )
    edges = materialize(edges.unionByName(_build_clique_edges(cliques)), "verified")
    roots = connected_components(edges.select("node", "root").distinct())

    link_counts = edges.groupBy("point").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    counts = points.join(link_counts, "point", "left").select(
        "digest", "first_id", n_links.alias("n")
    )
    groups = counts.join(roots, F.col("first_id") == F.col("node"), "left")
    component_id = F.coalesce("root", "first_id", "vec_id")
    return rows.join(groups, "digest", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add a `digest` hash of the label and vector, or null for rows that cannot be linked."""
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    has_id_and_label = F.isnotnull("vec_id") & F.isnotnull("label")
    is_valid = has_id_and_label & is_finite & F.exists("vector", lambda x: x != 0)
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "vector")), 256))
    return rows.withColumn("digest", F.when(is_valid, digest))


def _deduplicate_points(rows: DataFrame) -> DataFrame:
    deduplicated = rows.groupBy("digest", "label", "vector").agg(
        F.min("vec_id").cast("long").alias("first_id"),
        F.count("digest").alias("copies"),
    )
    points = deduplicated.filter(F.col("copies") > 0).withColumns(
        {
            "point": F.monotonically_increasing_id(),
            "group": F.xxhash64("label", F.size("vector")),
            "norm": F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x)),
        }
    )
    return materialize(points.drop("label"), "points")


def _find_cliques(oversized_leaves: DataFrame, threshold: float) -> DataFrame:
    """Return points near an oversized leaf's centre, with the largest such leaf as `clique`."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _CLIQUE_TOLERANCE
    norm_product = F.col("norm") * F.sqrt(dot("centre", "centre"))
    core_points = oversized_leaves.filter(
        dot("vector", "centre") > half_angle_cosine * norm_product
    )
    largest_leaf = F.max(F.struct("size", "node"))["node"].alias("clique")
    cliques = core_points.groupBy("point", "group", "first_id", "copies").agg(
        largest_leaf
    )
    return materialize(cliques.filter(F.col("clique") != _NO_CLIQUE), "cliques")


def _build_clique_edges(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("group", "clique").agg(
        F.min("first_id").alias("root"), F.sum("copies").alias("total")
    )
    return cliques.join(
        materialize(totals, "clique-sizes"), ["group", "clique"]
    ).select(
        "point",
        F.col("first_id").alias("node"),
        "root",
        (F.col("total") - F.col("copies")).alias("links"),
    )


def _get_leaf_members(
    points: DataFrame, assignments: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Return one row per leaf and point, with the point's lower-id leaves in `earlier`.

    `probe` is true for points outside the leaf's largest clique.
    """
    cliques = cliques.select("point", "clique")
    clique_counts = (
        assignments.join(cliques, "point").groupBy(*NODE_KEY, "clique").count()
    )
    main_cliques = clique_counts.groupBy(*NODE_KEY).agg(
        F.max(F.struct("count", "clique"))["clique"].alias("main")
    )
    leaves = assignments.groupBy("point").agg(
        F.sort_array(F.collect_set("node")).alias("leaves")
    )
    return (
        points.drop("digest")
        .join(leaves, "point")
        .join(cliques, "point", "left")
        .select("*", F.posexplode("leaves").alias("place", "node"))
        .join(materialize(main_cliques, "main-cliques"), NODE_KEY, "left")
        .withColumn("earlier", F.slice("leaves", 1, F.col("place")))
        .withColumn("probe", F.coalesce(F.col("clique") != F.col("main"), F.lit(True)))
        .fillna(_NO_CLIQUE, ["clique"])
        .drop("leaves", "place", "main")
    )


def _verify_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, [*NODE_KEY, "tile"]):
        tiles = (batch[start:stop] for start, stop in pairwise(offsets))
        yield pa.concat_batches(
            [_compute_tile_edges(tile, threshold) for tile in tiles]
        )


def _compute_tile_edges(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return the link count and a star edge for each member that has links within the tile."""
    point, first_id, copies, clique = columns_to_numpy(
        tile, "point", "first_id", "copies", "clique"
    )
    is_probe, in_row, in_column = columns_to_numpy(tile, "probe", "in_row", "in_column")
    rows = np.flatnonzero(in_row)
    columns = np.flatnonzero(in_column)
    vectors = unit_vectors(tile)

    row_idx, column_idx = np.nonzero(vectors[rows] @ vectors[columns].T >= threshold)
    left, right = rows[row_idx], columns[column_idx]
    same_clique = (clique[left] == clique[right]) & (clique[left] != _NO_CLIQUE)
    # A pair of probes appears in both orders, so keep only one of them.
    is_new_pair = ~same_clique & (~is_probe[right] | (point[left] < point[right]))
    left = left[is_new_pair]
    right = right[is_new_pair]
    is_first_shared_leaf = ~_shares_earlier_leaf(tile["earlier"], left, right)
    left = left[is_first_shared_leaf]
    right = right[is_first_shared_leaf]

    links = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    star_nodes, star_roots = contract_to_stars(np.stack([left, right]))
    root[star_nodes] = star_roots
    edges = {"point": point, "node": first_id, "root": first_id[root], "links": links}
    return pa.record_batch(edges).filter(links > 0)


def _shares_earlier_leaf(
    earlier_leaves: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that also share a leaf with a smaller id.

    Each pair is counted only in the first leaf it shares, to avoid double counting.
    """
    if not len(left):
        return np.zeros(0, bool)
    linked_members = np.union1d(left, right)
    members_by_leaf = {}
    for member, leaves in zip(
        linked_members, earlier_leaves.take(linked_members).to_pylist()
    ):
        for leaf in leaves:
            members_by_leaf.setdefault(leaf, []).append(member)
    shares_leaf = np.zeros((len(earlier_leaves), len(earlier_leaves)), bool)
    for members in {
        tuple(members) for members in members_by_leaf.values() if len(members) > 1
    }:
        shares_leaf[np.ix_(members, members)] = True
    return shares_leaf[left, right]
