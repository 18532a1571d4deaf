"""Test source mix targets against iterative redistribution, and pivotal sampling invariants."""

import re
from collections import Counter

import numpy as np
import pytest

from epimart.llm import mixing, queries
from epimart.llm.batches import splitmix64
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0d]+", text or ""))


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[idx % 3] for idx, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return shares | capped
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_on_target(plan, rows):
    source_sizes = Counter()
    doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        source_sizes[source] += words(text)
        doc_sizes[doc_id, source] += words(text)
    targets = reference_targets(source_sizes)
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (r[0], words(r[1])) for r in rows
    )
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        max_doc_size = max(
            size for (_, doc_source), size in doc_sizes.items() if doc_source == source
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1e-6


def test_sample_meets_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("documents")
    ]
    assert_on_target(queries.source_mix(spark, sample_dir).collect(), rows)


def test_deep_reduction_tree_meets_targets_regardless_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 1 + n % 9), "hot" if n % 3 else f"s{n % 7}")
        for n in range(600)
    ]
    corpus = make_documents_df(
        spark, [(id_, text, None, source) for id_, text, source in rows]
    )
    weights = mixing.assign_cyclic_weights(corpus, (5, 2, 1))
    plan, repartitioned_plan = (
        sorted(mixing.plan_mix(df, weights, 1.5, fan_in=8).collect())
        for df in (corpus, corpus.repartition(5))
    )
    assert plan == repartitioned_plan
    assert_on_target(plan, rows)


def test_pivotal_sample_preserves_total_and_expected_values():
    fractions = np.array([0.1, 0.5, 0.9, 0.3, 0, 0.7])
    weights = np.array([1.0, 9, 3, 1e-9, 2, 4])
    draws = np.array(
        [
            mixing.pivotal_sample(fractions, weights, splitmix64(np.arange(6), seed))
            for seed in range(3000)
        ]
    )
    assert draws @ weights == pytest.approx(np.full(3000, fractions @ weights))
    assert ((draws % 1 != 0).sum(axis=1) <= 1).all()
    assert draws.mean(axis=0) == pytest.approx(fractions, abs=0.03)


def test_edge_case_rows_are_planned_and_replicated_with_all_columns(odd_documents):
    weights = mixing.assign_cyclic_weights(odd_documents, (5, 2, 1))
    plan = mixing.plan_mix(odd_documents, weights, 1.5).collect()
    assert_on_target(
        plan, [(id_, text, source) for id_, text, _, source in EDGE_CASE_DOCUMENTS]
    )
    mixed = mixing.mix_documents(odd_documents, weights, 1.5)
    assert mixed.columns == odd_documents.columns
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter(collect_sorted_rows(mixed, "doc_id", "source")) == expected_counts


def test_source_without_weight_gets_zero_copies(spark, odd_documents):
    weights = spark.createDataFrame(
        [("s0", 1.0), ("s1", None)], "source string, weight double"
    )
    plan = mixing.plan_mix(odd_documents, weights).collect()
    assert all(row.copies == 2 * (row.source == "s0") for row in plan)


def test_empty_input_returns_no_rows(no_documents):
    assert (
        mixing.mix_documents(
            no_documents, mixing.assign_cyclic_weights(no_documents, [1])
        ).count()
        == 0
    )
