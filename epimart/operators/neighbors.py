"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

The candidates in each pool are recursively split by quantiles into cells of bounded size, forming
a k-d tree with one DataFrame of bounding boxes per level. Each query first searches its home cell
(the leaf it falls into) to get an upper bound on its neighbours' distance, then searches only the
other cells whose bounding boxes are within that radius.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.vectors import distance_to_box, array_to_columns
from epimart.sources.scratch import materialize

CELL_SIZE = 1024

_MAX_FAN_OUT = 8
_QUERIES_PER_GROUP = 20_000
_QUERIES_PER_PRODUCT = 256


@dataclass(frozen=True)
class _KDTree:
    """A k-d tree per pool.

    `levels` maps each `cell` to its `children`, from the root down. `points` holds the candidates
    with their leaf cells.
    """

    levels: list[DataFrame]
    points: DataFrame
    dimensions: int


def find_nearest_neighbors(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    dimensions: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each query's `k` nearest candidates as `query`, `place`, `match` and `distance`.

    `candidates_df` has a unique `match`, a `vector` and an integer `pool`. `queries_df` has a
    `query`, a `vector` and a `pool`, with one row for each of the few pools a query may search.
    """
    tree = _build_tree(_drop_excess_duplicates(candidates_df, k), dimensions, cell_size)
    root_queries_df = queries_df.withColumns(
        {"cell": _root(), "radius": F.lit(math.inf)}
    )
    if not tree.levels:
        return _best(_search_leaves(root_queries_df, tree, k), k)

    home_queries_df = materialize(
        _descend_to_nearest(root_queries_df, tree), "home-visits"
    )
    home_matches_df = materialize(
        _best(_search_leaves(home_queries_df, tree, k), k).drop("place"),
        "first-neighbors",
    )
    radius = F.when(F.count("*") == k, F.max("distance")).otherwise(math.inf)
    bounded_queries_df = (
        home_queries_df.withColumns({"home": F.col("cell"), "cell": _root()})
        .drop("radius")
        .join(home_matches_df.groupBy("query").agg(radius.alias("radius")), "query")
    )
    nearby_queries_df = materialize(
        _descend_within_radius(bounded_queries_df, tree).filter("cell != home"),
        "visits",
    )
    return _best(
        home_matches_df.unionByName(_search_leaves(nearby_queries_df, tree, k)), k
    )


def _drop_excess_duplicates(candidates_df: DataFrame, k: int) -> DataFrame:
    """Keep the first `k` duplicates of a vector per pool; the rest can never be in the top `k`."""
    duplicate_rank = F.row_number().over(
        Window.partitionBy("pool", "vector").orderBy("match")
    )
    return (
        candidates_df.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k)
        .drop("copy")
    )


def _build_tree(candidates_df: DataFrame, dimensions: int, cell_size: int) -> _KDTree:
    points_df = materialize(candidates_df.withColumn("cell", _root()), "points")
    max_pool_size = (
        points_df.groupBy("pool").count().agg(F.max("count")).first()[0] or 0
    )
    num_leaves = math.ceil(max_pool_size / cell_size)
    depth = math.ceil(math.log(num_leaves, _MAX_FAN_OUT)) if num_leaves > 1 else 0
    levels = []
    for _ in range(depth):
        fan_out = math.ceil(num_leaves ** (1 / depth))
        points_df = materialize(_split_cells(points_df, dimensions, fan_out), "points")
        levels.append(
            materialize(_bounding_boxes_by_parent(points_df, dimensions), "boxes")
        )
    return _KDTree(
        levels, points_df.select("pool", "cell", "match", "vector"), dimensions
    )


def _split_cells(points_df: DataFrame, dimensions: int, fan_out: int) -> DataFrame:
    """Split each cell into `fan_out` equal-sized children along its highest-variance axis."""
    variances = F.array(*(F.var_pop(value) for value in _coordinates(dimensions)))
    split_axis = F.array_position(variances, F.array_max(variances)).cast("int")
    axes_df = points_df.groupBy("pool", "cell").agg(split_axis.alias("axis"))

    # Add jitter so that points sharing a coordinate can be split. Searches use bounding boxes of
    # the original coordinates, so the results remain exact.
    value = F.element_at("vector", F.col("axis"))
    jittered_value = value + (F.abs(value) + 1) * 1e-9 * (F.xxhash64("match") / 2.0**63)
    projected_df = points_df.join(axes_df, ["pool", "cell"]).withColumn(
        "position", jittered_value
    )
    quantiles = F.percentile_approx(
        "position", [n / fan_out for n in range(1, fan_out)]
    )
    split_points_df = projected_df.groupBy("pool", "cell").agg(quantiles.alias("cuts"))
    child_index = sum(
        (F.col("position") > F.col("cuts")[n]).cast("int") for n in range(fan_out - 1)
    )
    return projected_df.join(split_points_df, ["pool", "cell"]).select(
        "pool",
        "match",
        "vector",
        F.col("cell").alias("parent"),
        (F.col("cell") * fan_out + child_index).alias("cell"),
    )


def _bounding_boxes_by_parent(points_df: DataFrame, dimensions: int) -> DataFrame:
    boxes_df = points_df.groupBy("pool", "parent", "cell").agg(
        F.array(*map(F.min, _coordinates(dimensions))).alias("low"),
        F.array(*map(F.max, _coordinates(dimensions))).alias("high"),
    )
    children = F.collect_list(F.struct("cell", "low", "high")).alias("children")
    return (
        boxes_df.groupBy("pool", "parent")
        .agg(children)
        .withColumnRenamed("parent", "cell")
    )


def _descend_to_nearest(queries_df: DataFrame, tree: _KDTree) -> DataFrame:
    def score_child(child: Column) -> Column:
        return F.struct(
            _distance_to_box(child, tree.dimensions), child["cell"].alias("cell")
        )

    nearest_cell = F.array_min(F.transform("children", score_child))["cell"]
    for level_df in tree.levels:
        # An inner join would make Spark re-evaluate `cell` for an inferred not-null filter.
        joined_df = queries_df.join(level_df, ["pool", "cell"], "left")
        queries_df = joined_df.withColumn("cell", nearest_cell).drop("children")
    return queries_df


def _descend_within_radius(queries_df: DataFrame, tree: _KDTree) -> DataFrame:
    within_radius = _distance_to_box(F.col("child"), tree.dimensions) < F.col("radius")
    for level_df in tree.levels:
        queries_df = (
            queries_df.join(level_df, ["pool", "cell"])
            .withColumn("child", F.explode("children"))
            .filter(within_radius)
            .withColumn("cell", F.col("child.cell"))
            .drop("children", "child")
        )
    return queries_df


def _search_leaves(queries_df: DataFrame, tree: _KDTree, k: int) -> DataFrame:
    """For each (query, leaf) pair, return the leaf's `k` nearest points within `radius`.

    To limit skew, the queries for a hot leaf are salted into groups of bounded size, and the leaf's
    points are replicated to each group.
    """
    dimensions = tree.dimensions
    group_cols = ["pool", "cell", "share"]
    salt_counts_df = queries_df.groupBy("pool", "cell").agg(
        F.ceil(F.count("*") / _QUERIES_PER_GROUP).alias("shares")
    )
    salted_queries_df = (
        queries_df.join(salt_counts_df, ["pool", "cell"])
        .withColumn("share", F.pmod(F.xxhash64("query"), "shares"))
        .select(*group_cols, "query", "vector", "radius")
    )
    salted_points_df = (
        tree.points.join(salt_counts_df, ["pool", "cell"])
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select(*group_cols, "match", "vector")
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def search(query_table: pa.Table, leaf_table: pa.Table) -> pa.Table:
        query_vectors, points = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
            for table in (query_table, leaf_table)
        )
        num_neighbors = min(k, len(points))
        # Centre the points, since dot products lose precision far from the origin. Use the median
        # because the mean is sensitive to outliers.
        centre = np.median(points, axis=0)
        centred_points = points - centre
        half_squared_norms = (centred_points**2).sum(axis=1) / 2
        neighbor_indices = np.empty((len(query_vectors), num_neighbors), dtype=np.int64)
        for start in range(0, len(query_vectors), _QUERIES_PER_PRODUCT):
            batch = slice(start, start + _QUERIES_PER_PRODUCT)
            distance_scores = (
                half_squared_norms - (query_vectors[batch] - centre) @ centred_points.T
            )
            neighbor_indices[batch] = np.argpartition(
                distance_scores, num_neighbors - 1, axis=1
            )[:, :num_neighbors]
        distances = np.linalg.norm(
            points[neighbor_indices] - query_vectors[:, None, :], axis=2
        )
        within_radius = distances <= query_table["radius"].to_numpy()[:, None]
        return pa.table(
            {
                "query": query_table["query"].take(np.nonzero(within_radius)[0]),
                "match": leaf_table["match"].take(neighbor_indices[within_radius]),
                "distance": distances[within_radius],
            }
        )

    dtypes = dict(salted_queries_df.dtypes + salted_points_df.dtypes)
    schema = f"query {dtypes['query']}, match {dtypes['match']}, distance double"
    return (
        salted_queries_df.groupBy(*group_cols)
        .cogroup(salted_points_df.groupBy(*group_cols))
        .applyInArrow(search, schema)
    )


def _best(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "match"))
    ranked_df = matches_df.select("query", rank.alias("place"), "match", "distance")
    return ranked_df.filter(F.col("place") <= k)


def _root() -> Column:
    return F.lit(0).cast("bigint")


def _coordinates(dimensions: int) -> list[Column]:
    return array_to_columns(F.col("vector"), dimensions)


def _distance_to_box(box: Column, dimensions: int) -> Column:
    return distance_to_box(F.col("vector"), box["low"], box["high"], dimensions)
