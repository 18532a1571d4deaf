"""Test spill-forest embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from epimart.llm.embedding_dedup import group_similar_vectors
from epimart.llm.spill_forest import ForestConfig, build_forest
from tests.llm.corpus import reference_connected_components, table
from tests.support import assert_same_rows, collect_sorted_rows

COLUMNS = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_single_label_df(spark, vectors):
    return table(
        spark,
        COLUMNS,
        [(id_, vector, 0) for id_, vector in enumerate(vectors.tolist())],
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    # Real embeddings have a nonzero mean, so hyperplanes through the origin would not split them.
    base = normalize_vectors(rng.normal(size=(1600, 48)) + 0.5)
    neighbors = [
        make_vectors_at_cosine(base[:1000], 0.9301, rng),
        make_vectors_at_cosine(base[1000:], 0.9299, rng),
    ]
    vectors = np.vstack([base, *neighbors])
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    grouped = group_similar_vectors(
        make_single_label_df(spark, vectors * 7), forest=ForestConfig(leaf_size=32)
    )
    actual = np.array(collect_sorted_rows(grouped, "vec_id", "n_links"))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def test_skewed_group_has_exact_link_counts_with_cliques_and_tiles(spark):
    rng = np.random.default_rng(1)
    background = normalize_vectors(rng.normal(size=(300, 32)))
    duplicates = np.repeat(background[:1], 250, axis=0)
    near_duplicates = make_vectors_at_cosine(duplicates, 0.999, rng)
    borderline = make_vectors_at_cosine(
        duplicates[:60], rng.uniform(0.9, 0.99, (60, 1)), rng
    )
    vectors = rng.permutation(
        np.vstack(
            [background, duplicates[:50], near_duplicates, borderline, borderline[:9]]
        )
    )
    adjacency = vectors @ vectors.T >= 0.93
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, groups[n], groups[n] == n) for n in groups
    ]
    forest = ForestConfig(leaf_size=32, min_trees=20)
    grouped = group_similar_vectors(
        make_single_label_df(spark, vectors), forest=forest, tile_size=24
    )
    assert_same_rows(grouped.collect(), expected)


def test_oversized_leaves_are_resplit(spark):
    rng = np.random.default_rng(2)
    vectors = make_vectors_at_cosine(
        np.repeat(np.eye(32)[:1] * [[1], [-1]], 500, axis=0), 0.8, rng
    )
    rows = [(point, 0, vector, 1.0) for point, vector in enumerate(vectors.tolist())]
    points = spark.createDataFrame(rows, ["point", "group", "vector", "norm"])
    max_leaf_sizes = []
    for resplits in (0, 1):
        assignments, _ = build_forest(
            points, 0.99, ForestConfig(leaf_size=4, min_trees=3, resplits=resplits)
        )
        assert assignments.select("point").distinct().count() == len(rows)
        max_leaf_sizes.append(
            max(collect_sorted_rows(assignments.groupBy("node").count(), "count"))
        )
    assert max_leaf_sizes[1] < max_leaf_sizes[0]


@pytest.mark.parametrize(
    ("threshold", "mutual_cosine", "min_trees"), [(0.93, 0.9, 8), (0.98, 0.7, 1)]
)
def test_recall_holds_when_dense_cluster_overflows_leaves(
    spark, threshold, mutual_cosine, min_trees
):
    rng = np.random.default_rng(3)
    background = normalize_vectors(rng.normal(size=(800, 64)))
    cluster = make_vectors_at_cosine(
        np.repeat(background[:1], 600, axis=0), math.sqrt(mutual_cosine), rng
    )
    vectors = np.vstack(
        [
            background[1:],
            cluster,
            make_vectors_at_cosine(cluster, threshold + 1e-4, rng),
        ]
    )
    expected = (vectors @ vectors.T >= threshold).sum(axis=1) - 1
    forest = ForestConfig(leaf_size=4, min_trees=min_trees)
    grouped = group_similar_vectors(
        make_single_label_df(spark, vectors), threshold, forest
    )
    actual = np.array(sorted(collect_sorted_rows(grouped, "vec_id", "n_links")))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def test_edge_case_vectors_get_expected_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 0.0], 0), (2, [1e200, 1e199], 0), (2, [1e200, 1e199], 0)]
    rows += [(3, [1.0, 0.0], 1), (4, [1.0, 0.0], None), (5, [1.0, 0.0], None)]
    rows += [(6, [1.0, 0.0, 0.0], 0), (7, [2.0, 0.0, 0.1], 0), (None, [1.0, 0.0], 0)]
    expected = [
        (id_, 0, id_, True)
        for id_ in [3, 4, 5, *range(100, 100 + len(invalid_vectors))]
    ]
    expected += [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, False),
    ]
    expected += [(6, 1, 6, True), (7, 1, 6, False)]
    assert_same_rows(
        group_similar_vectors(table(spark, COLUMNS, rows)).collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(table(spark, COLUMNS, [])).count() == 0


def test_tree_count_grows_with_depth():
    assert (
        ForestConfig().trees(10**4, 0.93) == 8 < ForestConfig().trees(10**10, 0.93) < 40
    )
