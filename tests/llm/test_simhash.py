"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from epimart.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    read_sample_rows,
    reference_connected_components,
)
from tests.support import assert_same_rows, collect_sorted_rows

ALL_BITS = (1 << 64) - 1


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = [str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def reference_clusters(fingerprints, max_distance=3):
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) & ALL_BITS).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def test_sample_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows("documents")
    }
    groups = reference_clusters(fingerprints)
    assert len(set(groups.values())) < len(fingerprints)
    expected = [(id_, f"{fingerprints[id_]:016x}", groups[id_]) for id_ in fingerprints]
    assert_same_rows(queries.text_duplicates(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_finds_all_pairs_with_skewed_fingerprints(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(centre, n_bits):
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(200)]
    values = centres + [
        flip_random_bits(centre, distance + n % 2) for n, centre in enumerate(centres)
    ]
    values += [flip_random_bits(centres[0], rng.randint(0, 5)) for _ in range(200)]
    fingerprints = {
        id_: value - (value >> 63 << 64) for id_, value in enumerate(values)
    }
    fingerprints_df = spark.createDataFrame(
        fingerprints.items(), "doc_id long, fingerprint long"
    )
    grouped = simhash.group_fingerprints(fingerprints_df, distance, tile_size=16)
    assert dict(
        collect_sorted_rows(grouped, "doc_id", "component_id")
    ) == reference_clusters(fingerprints, distance)


def test_edge_case_rows_get_expected_groups(odd_documents):
    fingerprints = [
        (id_, reference_simhash(text)) for id_, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    groups = reference_clusters(
        {id_: value for id_, value in fingerprints if id_ is not None}
    )
    assert (groups[3], groups[32]) == (-5, 30)
    actual = simhash.group_near_duplicates(odd_documents).collect()
    assert_same_rows(
        [(id_, value & ALL_BITS, group) for id_, value, group in actual],
        [(id_, value, groups.get(id_)) for id_, value in fingerprints],
    )


def test_deduplication_keeps_one_full_row_per_group(odd_documents):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected_ids = {id_ for id_, *_ in EDGE_CASE_DOCUMENTS} - {None, 3, 31, 32}
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (id_,) for id_ in [None, None, *sorted(expected_ids)]
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert simhash.drop_near_duplicates(no_documents).count() == 0
