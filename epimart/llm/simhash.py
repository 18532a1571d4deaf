"""Near-duplicate text detection with SimHash, using a covering code to find candidate pairs.

Two fingerprints within Hamming distance d differ by at most t = d // 2 bits in at least one of
their 32-bit halves. The anchors for a half are the codewords of a Hamming code: the values whose
set-bit positions XOR to zero. The code has covering radius 1, so every half has a nearest anchor
at most one bit away. Each fingerprint is replicated to every anchor within 1 + t bits of either
half, which includes a nearest anchor of every fingerprint within distance d. At each anchor, the
probes (fingerprints for which it is the nearest anchor) are compared with all fingerprints
replicated there, so no pair is missed (Afrati et al., 2014).

For d = 3, the replication factor is 33, over 2 ** 28 anchors. A code with the same radius over all
64 bits would need a replication factor above 10,000.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm.batches import (
    iter_bounded_slices,
    columns_to_numpy,
    map_text_batches,
    concat_ranges,
    rebatch_by_group,
)
from epimart.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    edges_to_batch,
    contract_to_stars,
)
from epimart.llm.tiles import assign_tiles
from epimart.sources.scratch import materialize

HASH_SEED = 42

_HALF_BITS = 32
_MAX_HASHES_IN_MEMORY = (1 << 16) - 1
_MAX_PAIRS_IN_MEMORY = 1 << 19


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text` as a signed integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every shingle of
    `shingle_words` words, including duplicates, is hashed with XXH64, and a fingerprint bit is set
    if it is set in more than half of the hashes. A shorter text forms a single shingle. Null text
    or text without words returns zero.
    """

    def hash_batch(texts: list[str]) -> list[int]:
        return [_simhash(doc.encode().lower().split(), shingle_words) for doc in texts]

    return map_text_batches(text, "long", hash_batch)


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance `max_distance`.

    Reads `doc_id` and `text`, and ignores other columns. Returns one row per input row with
    `doc_id`, `fingerprint` and `component_id` (the smallest ID in the group). Texts without words
    all have fingerprint zero and so are grouped together. Rows with the same ID are treated as one
    document. Rows with a null ID are never linked and get a null `component_id`. Empty input
    produces empty output.
    """
    fingerprints = documents.select(
        "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Group a materialized table of `doc_id` and `fingerprint` as in `group_near_duplicates`.

    Identical fingerprints are deduplicated before replication. To limit skew, an anchor with more
    than `tile_size` fingerprints is split across multiple tasks.
    """
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("node")
    )
    nodes = materialize(nodes.dropna(), "distinct-fingerprints")

    tiles = assign_tiles(
        replicate_to_anchors(nodes, max_distance), ["anchor"], "fingerprint", tile_size
    )
    edges = tiles.mapInArrow(
        partial(_find_near_duplicate_edges, max_distance), EDGE_SCHEMA
    )
    groups = nodes.join(connected_components(edges), "node", "left")
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("root", "node"))
    return fingerprints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per `group_near_duplicates` group, preserving all columns.

    Keeps the row with the smallest ID, breaking ties by text. Rows with a null ID are deduplicated
    separately, keeping one per distinct text.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    remaining_df = documents.join(
        materialize(duplicate_ids, "copies"), "doc_id", "left_anti"
    )
    non_null_id_df = _deduplicate_by_key(
        remaining_df.filter(F.isnotnull("doc_id")), "doc_id"
    )
    return _deduplicate_by_key(
        documents.filter(F.isnull("doc_id")), "text"
    ).unionByName(non_null_id_df)


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit each row once per `anchor` of its `fingerprint`; `probe` marks each half's nearest."""
    fingerprint = F.col("fingerprint")
    half = F.col("half")
    low = fingerprint.bitwiseAND((1 << _HALF_BITS) - 1)
    # Set an extra bit so that upper-half anchors cannot collide with lower-half anchors.
    high = F.shiftrightunsigned(fingerprint, _HALF_BITS).bitwiseOR(1 << _HALF_BITS)
    flip_masks_json = json.dumps(_flips_by_syndrome(1 + max_distance // 2))
    flip_masks = F.from_json(F.lit(flip_masks_json), "array<array<long>>")[
        _syndrome(half)
    ]
    return (
        fingerprints.withColumn("half", F.explode(F.array(low, high)))
        .select("*", F.posexplode(flip_masks).alias("nearness", "flip"))
        .select(
            *fingerprints.columns,
            half.bitwiseXOR(F.col("flip")).alias("anchor"),
            (F.col("nearness") == 0).alias("probe"),
        )
    )


def _deduplicate_by_key(documents: DataFrame, key: str) -> DataFrame:
    row_number_col = f"place_{uuid.uuid4().hex}"
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("text"))
    return (
        documents.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _syndrome(half: Column) -> Column:
    """Compute the Hamming syndrome, which is the XOR of the positions of the set bits."""
    syndrome = F.lit(0)
    for syndrome_bit in (1, 2, 4, 8, 16):
        parity_mask = sum(1 << bit for bit in range(_HALF_BITS) if bit & syndrome_bit)
        syndrome += F.bit_count(half.bitwiseAND(parity_mask)) % 2 * syndrome_bit
    return syndrome


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """List each syndrome's XOR masks of up to `radius` bits that give an anchor, nearest first."""
    flip_masks = [[] for _ in range(_HALF_BITS)]
    for num_bits in range(radius + 1):
        for bits in combinations(range(_HALF_BITS), num_bits):
            flip_masks[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return flip_masks


def _find_near_duplicate_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, ["anchor", "tile"]):
        fingerprints, nodes, is_probe = columns_to_numpy(
            batch, "fingerprint", "node", "in_row"
        )
        probes = np.flatnonzero(is_probe)
        tile_idx = np.searchsorted(bounds, probes, side="right") - 1
        starts = bounds[tile_idx]
        sizes = np.diff(bounds)[tile_idx]
        edges = np.empty((2, 0), np.int64)
        for chunk in iter_bounded_slices(sizes, _MAX_PAIRS_IN_MEMORY):
            probe_idx = np.repeat(probes[chunk], sizes[chunk])
            candidate_idx = concat_ranges(starts[chunk], sizes[chunk])
            distance = np.bitwise_count(
                (fingerprints[probe_idx] ^ fingerprints[candidate_idx]).view(np.uint64)
            )
            is_match = (distance <= max_distance) & (probe_idx != candidate_idx)
            edges = contract_to_stars(
                np.hstack(
                    [
                        edges,
                        [nodes[probe_idx[is_match]], nodes[candidate_idx[is_match]]],
                    ]
                )
            )
        yield edges_to_batch(edges)


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_HASHES_IN_MEMORY):
        hash_bytes = hashes[start : start + _MAX_HASHES_IN_MEMORY].view(np.uint8)
        bits = np.unpackbits(hash_bytes, bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority_bits, "little", signed=True)
