"""Test the corpus pipeline end to end on edge-case documents, including synthetic PII."""

from collections import Counter

import numpy as np

import corpus_pipeline
from epimart.llm.queries import production_tokenizer
from epimart.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

INJECTED_DOCUMENTS = [
    (50, generate_text(50, 40) + " mail ka.mi@example.org", None, "s0"),
    (51, generate_text(51, 3000), "aa", "s0"),
    (52, generate_text(51, 3000).upper() + " ka", "aa", "s1"),
]


def test_each_stage_produces_expected_output(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS + INJECTED_DOCUMENTS)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert not outputs or docs.columns == corpus_pipeline.COLUMNS
        docs = materialize(stage(spark, docs, "unused"), name)
        outputs.append(docs.collect())
    identified, deduplicated, redacted, mixed, encoded = outputs

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(EDGE_CASE_DOCUMENTS + INJECTED_DOCUMENTS) - count_ids(
        identified
    ) == Counter([30, 31, 32, 33, None])
    assert count_ids(identified) - count_ids(deduplicated) == Counter([3, 37, 52])
    redacted_text = generate_text(50, 40) + " mail [EMAIL]"
    assert {row[:3] for row in redacted} - {row[:3] for row in deduplicated} == {
        (50, redacted_text, "aa")
    }
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) <= set(redacted) and max(count_ids(mixed).values()) == 2
    packed = production_tokenizer().encode([row.text for row in mixed])
    expected = [
        (row.doc_id, np.frombuffer(p, "<u4").tolist()) for row, p in zip(mixed, packed)
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in encoded], expected)


def test_unlabelled_documents_with_letters_are_kept(spark):
    unlabelled_df = make_documents_df(spark, [(1, "words"), (2, "123"), (3, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, "unused")
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
