"""Test connected components and tiling, which both near-duplicate operators depend on."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from epimart.llm import components
from epimart.llm.tiles import assign_tiles
from tests.llm.corpus import reference_connected_components


@pytest.fixture
def uncoalesced(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_path_and_star_graphs_are_merged_across_partitions(spark, uncoalesced):
    shuffled = random.Random(0).sample(range(-40, 40), 80)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(100, 130)),
        *((999, n) for n in range(200, 260)),
    ]
    edges += [(500, 500), (100, 101)]
    actual = components.connected_components(
        spark.createDataFrame(edges, components.EDGE_SCHEMA)
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_node_with_edges_in_two_batches_is_merged(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 1)
    batches = [components.edges_to_batch(np.array([[9], [root]])) for root in (2, 1)]
    contracted = [
        row
        for batch in components._contract_partition(iter(batches))
        for row in batch.to_pylist()
    ]
    assert contracted == [{"node": 2, "root": 1}, {"node": 9, "root": 1}]


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once(spark):
    members = [(0, n, n % 3 == 0) for n in range(90)] + [
        (1, n, n < 2) for n in range(5)
    ]
    members += [(2, n, False) for n in range(40)]
    tiled_df = assign_tiles(
        spark.createDataFrame(members, "g long, id long, probe boolean"), ["g"], "id", 8
    )
    tiles = defaultdict(list)
    for row in tiled_df.collect():
        tiles[row.g, row.tile].append(row)
    pairs = (pair for tile in tiles.values() for pair in product(tile, tile))
    pair_counts = Counter(
        (a.g, a.id, b.id) for a, b in pairs if a.in_row and b.in_column
    )
    expected = [
        (g, a, b) for g, a, probe in members for h, b, _ in members if probe and g == h
    ]
    assert pair_counts == Counter(expected)
    assert max(map(len, tiles.values())) < 32
