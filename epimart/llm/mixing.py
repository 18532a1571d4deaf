"""Mix sources to target weights by sampling whole documents with pivotal dependent rounding.

All documents in a source have the same fractional expected copy count. Each pivotal step moves
word-weighted probability mass between two documents until one has an integer count, choosing the
direction at random so that both expectations are preserved (Deville and Tille, 1998). The source's
total never changes. Documents are hashed into buckets, each bucket passes its one unresolved
document up a reduction tree, and the last document of a source is rounded to the nearest integer.
Each source therefore deviates from its target by at most half a document.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm.batches import (
    columns_to_numpy,
    splitmix64,
    text_or_empty,
    uniform,
    rebatch_by_group,
)
from epimart.operators.rows import union_all
from epimart.sources.scratch import materialize

# Tolerance for treating a fraction as an integer. Also the sampling weight of an empty document.
_EPSILON = 1e-9
# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern`, in code point order with nulls last."""
    sorted_sources = (
        documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed_sources = materialize(
        sorted_sources.withColumn("id", F.monotonically_increasing_id()), "sources"
    )
    indexed_sources = indexed_sources.withColumn("part", F.shiftright("id", _ROW_BITS))
    # This unpartitioned window only processes one row per input partition.
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        indexed_sources.groupBy("part").count().select("part", offset.alias("offset"))
    )
    rank = F.col("offset") + F.col("id") % (1 << _ROW_BITS)
    weight = F.lit([float(value) for value in pattern])[
        (rank % len(pattern)).cast("int")
    ]
    return indexed_sources.join(offsets, "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of `total_share` times the total word count is split across sources in proportion to
    `weights` (`source`, `weight`). Each target is capped at `max_copies` times the source's size,
    and the excess is redistributed by weight. Sources without a positive weight get a zero target,
    and null is treated as a regular source. A task samples about `fan_in` documents at a time,
    regardless of source size.

    Reads `doc_id`, `source` and `text`, and ignores other columns. Returns one row per input row
    with `doc_id`, `source`, `size` (word count; 0 for null text), `source_size`, `target` (the
    source's target in words), `copies`, `taken` (`copies` times `size`) and `draw` (the sampling
    hash). Rows that match on all three input columns are sampled together as one larger document.
    The result is deterministic for the same rows and `seed`, regardless of row order or
    partitioning. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    doc_sizes = documents.select(
        "doc_id",
        _null_safe_source_key(),
        _sampling_hash(seed),
        word_count("text").alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows")), "sizes"
    )
    unit_words = F.col("size") * F.col("rows")
    source_totals = units.groupBy("key").agg(
        F.sum(unit_words).alias("source_size"), F.count("*").alias("n")
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = source_totals.join(source_weights, "key", "left").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "source_id": F.monotonically_increasing_id(),
        }
    )
    sources = _with_targets(
        materialize(sources, "source-sizes"), total_share, max_copies
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    unresolved_df = units.join(sources, "key").withColumns(
        {"copies": expected_copies, "words": unit_words}
    )
    max_source_units = sources.agg(F.max("n")).first()[0] or 0
    resolved_df = union_all(
        _iter_reduction_levels(unresolved_df, max_source_units, fan_in)
    )
    copies = F.col("copies").cast("long")
    return resolved_df.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "draw",
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its copy count from `plan_mix`, preserving all columns."""
    plan = plan_mix(documents, weights, total_share, max_copies, seed).filter(
        F.col("copies") > 0
    )
    copy_counts = plan.select(
        F.struct("doc_id", "source", "draw").alias("unit"), "copies"
    ).distinct()
    keyed_df = documents.select(
        F.struct("doc_id", "source", _sampling_hash(seed)).alias("unit"),
        F.struct("*").alias("row"),
    )
    return (
        keyed_df.join(materialize(copy_counts, "taken"), "unit")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct("source").alias("key")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw")


def _with_targets(
    sources: DataFrame, total_share: float, max_copies: float
) -> DataFrame:
    """Add each source's `target` by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = size * max_copies <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            break
        next_level = (total_words * total_share - capped_words * max_copies) / float(
            uncapped_weight
        )
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn(
        "target", F.least(size * float(max_copies), weight * level)
    )


def _iter_reduction_levels(
    units: DataFrame, max_source_units: int, fan_in: int
) -> Iterator[DataFrame]:
    """Yield the sampling units resolved at each level of the reduction tree, leaves first."""
    is_resolved = F.col("copies") == F.floor("copies")
    for level in count(1):
        num_buckets = F.ceil(F.col("n") / float(fan_in**level))
        bucketed_df = units.withColumns(
            {
                "bucket": F.pmod(F.xxhash64("draw", F.lit(level)), num_buckets),
                "at_root": num_buckets == 1,
            }
        )
        partitioned_df = bucketed_df.repartition(
            "source_id", "bucket"
        ).sortWithinPartitions("source_id", "bucket", "draw", "doc_id")
        sampled_df = materialize(
            partitioned_df.mapInArrow(
                partial(_sample_level, level), bucketed_df.schema
            ),
            "copies",
        )
        yield sampled_df.filter(is_resolved)
        if fan_in**level >= max_source_units:
            return
        units = sampled_df.filter(~is_resolved)


def _sample_level(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, ["source_id", "bucket"]):
        expected_copies, word_counts, draws, at_root = columns_to_numpy(
            batch, "copies", "words", "draw", "at_root"
        )
        fractions, integer_parts = np.modf(expected_copies)
        weights = np.maximum(word_counts, _EPSILON)
        keys = splitmix64(draws, level)
        for bucket in (slice(*pair) for pair in pairwise(bounds)):
            fractions[bucket] = pivotal_sample(
                fractions[bucket], weights[bucket], keys[bucket]
            )
        copies = integer_parts + np.where(at_root, np.rint(fractions), fractions)
        yield batch.set_column(
            batch.schema.get_field_index("copies"), "copies", pa.array(copies)
        )


def pivotal_sample(
    fractions: np.ndarray, weights: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Round all but at most one fraction to 0 or 1, preserving weighted sum and expectations."""
    fractions = fractions.copy()
    for step in count():
        is_resolved = np.abs(fractions - np.rint(fractions)) < _EPSILON
        fractions[is_resolved] = np.rint(fractions[is_resolved])
        unresolved = np.flatnonzero(~is_resolved)
        if len(unresolved) < 2:
            return fractions
        left, right = unresolved[:-1:2], unresolved[1::2]
        left_mass = fractions[left] * weights[left]
        right_mass = fractions[right] * weights[right]
        max_gain = np.minimum(weights[left] - left_mass, right_mass)
        max_loss = np.minimum(left_mass, weights[right] - right_mass)
        delta = np.where(
            uniform(keys[left], step) * (max_gain + max_loss) < max_loss,
            max_gain,
            -max_loss,
        )
        fractions[left] += delta / weights[left]
        fractions[right] -= delta / weights[right]
