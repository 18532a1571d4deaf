"""A random-projection spill forest (trees with overlapping splits), built as a DataFrame.

Each node splits its unit vectors with a random hyperplane near the centroid of the input set.
Vectors close to the hyperplane spill into both children, so near neighbours are rarely separated.
A node's hyperplane and child ids are derived from its id, so no tree is stored or broadcast and
each task can route its vectors independently.

The DataFrames here hold *points*: `point` (an id), `group` (only points in the same group share a
tree), `vector` and its `norm`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from statistics import NormalDist, fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import columns_to_numpy, splitmix64, uniform
from epimart.sources.scratch import materialize

NODE_KEY = ["group", "node"]

# Centroids are summed as integer multiples of this step, so they do not depend on row order.
_CENTROID_QUANTIZATION_STEP = 2.0**-20
_MAX_VALUES_IN_MEMORY = 1 << 18
# Evenly spaced hyperplane offsets, used to average the separation probability.
_SPLIT_OFFSETS = [(step + 0.5) / 16 - 0.5 for step in range(16)]

# Maps (set size, similarity threshold, spread) to the number of trees for a point.
_TreeCountFn = Callable[[int, float, float], int]


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for building the spill forest.

    Splits target `leaf_size` points per leaf. A leaf with more than four times as many is oversized
    and may be split again, up to `resplits` times. `spill` is the overlap margin on each side of a
    hyperplane, as a fraction of the distance threshold. Each point is assigned to at least
    `min_trees` trees, and to enough that a pair exactly at the threshold is expected to share a
    leaf with probability `recall` after all resplits.

    A point's `spread` is its distance from the centroid of the set being split. Hyperplanes pass
    near the centroid, so pairs close to it are separated most often and need more trees.
    """

    leaf_size: int = 128
    spill: float = 0.25
    min_trees: int = 8
    recall: float = 0.995
    resplits: int = 3
    seed: int = 0

    def trees(self, num_points: int, threshold: float, spread: float = 1.0) -> int:
        """Return the tree count for a point in a group, allowing for recall lost in resplits."""
        required = self._needed(
            num_points, threshold, spread, self.recall**self.resplits
        )
        return max(self.min_trees, required)

    def subtrees(self, num_points: int, threshold: float, spread: float) -> int:
        """Return the tree count for a point in an oversized leaf."""
        return self._needed(num_points, threshold, spread, 1.0)

    def worth_splitting(self, num_points: int, threshold: float, spread: float) -> bool:
        """Return whether a resplit is expected to halve a leaf's comparisons, over all subtrees."""
        if not spread:
            return False
        cdf = NormalDist(0, spread).cdf
        margin = self.spill * _cosine_to_euclidean(threshold)
        p_separated = fmean(
            2 * cdf(offset - margin) * cdf(-offset - margin)
            for offset in _SPLIT_OFFSETS
        )
        p_same_leaf = (1 - p_separated) ** self._depth(num_points)
        return self.subtrees(num_points, threshold, spread) * p_same_leaf < 0.5

    def _needed(
        self, num_points: int, threshold: float, spread: float, resplit_recall: float
    ) -> int:
        normal = NormalDist()
        overlap = 2 * self.spill
        distance = _cosine_to_euclidean(threshold)
        expected_excess = 2 * (normal.pdf(overlap) - overlap * normal.cdf(-overlap))
        # Hyperplane density at the midpoint of a pair. The random offset caps it at 1.
        midpoint_radius = math.sqrt(max(spread**2 - distance**2 / 4, 0))
        density = 2 * normal.cdf(0.5 / midpoint_radius) - 1 if midpoint_radius else 1
        # Even a distant pair is separated by at most half of the hyperplanes.
        p_separated = min(density * distance * expected_excess, 0.5)
        tree_recall = resplit_recall * (1 - p_separated) ** self._depth(num_points)
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-tree_recall))
            if tree_recall < 1
            else 1
        )

    def _depth(self, num_points: int) -> int:
        return math.ceil(math.log2(max(num_points / self.leaf_size, 1)))


def build_forest(
    points: DataFrame, threshold: float, config: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Assign every point to leaves in each of its trees.

    Returns the leaf assignments (`point`, `group`, `node`) and the points in leaves that remain
    oversized, each with its leaf's `node`, `size` and `centre`. A leaf that is oversized because of
    duplicate vectors or a dense topic cluster is not resplit, since hyperplanes would separate its
    matching pairs about as often as its other pairs.
    """
    margin = config.spill * _cosine_to_euclidean(threshold)
    max_leaf_size = 4 * config.leaf_size
    size = F.col("size")
    mean_cosine = dot("centre", "centre")

    def split_nodes(
        members: DataFrame, nodes: DataFrame, trees: _TreeCountFn
    ) -> DataFrame:
        depth = F.greatest(F.ceil(F.log2(size / config.leaf_size)), F.lit(0)).alias(
            "depth"
        )
        joined = members.join(nodes, NODE_KEY)
        joined = joined.select(
            "point", *NODE_KEY, "vector", "norm", "centre", "size", depth
        )
        route = partial(_route_to_leaves, trees, threshold, margin)
        return joined.mapInArrow(route, "point long, group long, node long")

    @F.udf("boolean", useArrow=False)
    def worth_splitting(num_points: int, cosine: float) -> bool:
        return config.worth_splitting(
            num_points, threshold, math.sqrt(max(1 - cosine, 0))
        )

    root_points = points.withColumn("node", F.xxhash64("group", F.lit(config.seed)))
    root_nodes = _compute_centroids(root_points).filter(size > 1)
    assignments = materialize(
        split_nodes(root_points, root_nodes, config.trees), "leaves"
    )
    for num_resplits in count():
        oversized = (
            assignments.groupBy(*NODE_KEY)
            .count()
            .filter(F.col("count") > max_leaf_size)
            .drop("count")
        )
        leaf_points = assignments.join(
            materialize(oversized, "crowded"), NODE_KEY
        ).join(points.drop("group"), "point")
        centroids = _compute_centroids(leaf_points)
        splittable = centroids.filter(
            (mean_cosine < threshold) & (size * (1 - mean_cosine) > max_leaf_size)
        )
        splittable = splittable.filter(worth_splitting(size, mean_cosine))
        if num_resplits == config.resplits or splittable.isEmpty():
            return assignments, leaf_points.join(centroids, NODE_KEY)
        unchanged = assignments.join(splittable, NODE_KEY, "left_anti")
        assignments = materialize(
            split_nodes(leaf_points, splittable, config.subtrees).unionByName(
                unchanged
            ),
            "leaves",
        )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two array columns in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """L2-normalize a batch of equal-length vectors in double precision."""
    return _to_matrix(batch["vector"]) / batch["norm"].to_numpy()[:, None]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _cosine_to_euclidean(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return each node's point count as `size` and its mean unit vector as `centre`."""
    components = members.select(
        *NODE_KEY, "norm", F.posexplode("vector").alias("axis", "value")
    )
    total = F.sum(
        (F.col("value") / F.col("norm") / _CENTROID_QUANTIZATION_STEP).cast("long")
    )
    means = components.groupBy(*NODE_KEY, "axis").agg(
        F.count("*").alias("size"),
        (total * _CENTROID_QUANTIZATION_STEP / F.count("*")).alias("mean"),
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    return materialize(
        means.groupBy(*NODE_KEY, "size").agg(centroid.alias("centre")), "centres"
    )


def _route_to_leaves(
    trees: _TreeCountFn,
    threshold: float,
    margin: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_by_vector_length(batches):
        point, group, node, depth = columns_to_numpy(
            batch, "point", "group", "node", "depth"
        )
        centred = unit_vectors(batch) - _to_matrix(batch["centre"])
        sizes, spreads = (
            batch["size"].to_pylist(),
            np.linalg.norm(centred, axis=1).tolist(),
        )
        tree_counts = np.array(
            [trees(size, threshold, spread) for size, spread in zip(sizes, spreads)]
        )
        for tree_idx in range(tree_counts.max()):
            active_rows = np.flatnonzero(tree_counts > tree_idx)
            root_ids = splitmix64(node[active_rows], tree_idx)
            for leaf_rows, leaf_ids in _traverse_tree(
                centred[active_rows], root_ids, depth[active_rows], margin
            ):
                row_idx = active_rows[leaf_rows]
                yield pa.record_batch(
                    {"point": point[row_idx], "group": group[row_idx], "node": leaf_ids}
                )


def _split_by_vector_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths):
            rows, chunk_size = batch.filter(lengths == length), max(
                1, _MAX_VALUES_IN_MEMORY // length
            )
            yield from (
                rows[start : start + chunk_size]
                for start in range(0, len(rows), chunk_size)
            )


def _traverse_tree(
    vectors: np.ndarray, node_ids: np.ndarray, depth: np.ndarray, margin: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Route each centred vector `depth` levels down from its node; yield (row indices, leaf ids)."""
    row_idx = np.arange(len(vectors))
    num_dims = vectors.shape[1]
    for level in range(depth.max() + 1):
        at_leaf = depth[row_idx] == level
        if at_leaf.any():
            yield row_idx[at_leaf], node_ids[at_leaf]
        row_idx = row_idx[~at_leaf]
        node_ids = node_ids[~at_leaf]

        unique_ids, inverse = np.unique(node_ids, return_inverse=True)
        planes = (uniform(unique_ids[:, None], np.arange(num_dims + 1)) - 0.5)[inverse]
        # Scale so that a unit vector's projection has variance 1. The last coefficient offsets the
        # hyperplane; without it, a dense cluster at the centroid would spill at every level.
        projection = (
            np.einsum("ij,ij->i", vectors[row_idx], planes[:, :-1]) * math.sqrt(12)
            + planes[:, -1]
        )
        left = projection <= margin
        right = projection >= -margin
        row_idx = np.append(row_idx[left], row_idx[right])
        node_ids = np.append(
            splitmix64(node_ids[left], num_dims + 1),
            splitmix64(node_ids[right], num_dims + 2),
        )
