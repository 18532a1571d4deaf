"""Test PII patterns against reference regexes, and the CRF against brute-force enumeration.

All names, numbers and credentials in this module are synthetic.
"""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epimart.llm import crf, pii, queries
from epimart.llm.pii_examples import generate_labelled_examples
from epimart.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_labelled_examples(spark))


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        if kind == "card":
            luhn = sum(
                sum(map(int, str(digit << idx % 2))) for idx, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def path_score(emissions, transitions, path):
    padded_path = [crf.OUTSIDE_LABEL, *path, crf.OUTSIDE_LABEL]
    return (
        emissions[range(len(path)), path].sum()
        + transitions[padded_path[:-1], padded_path[1:]].sum()
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a1.@+- (_٣", "b@c.d", "0.255.", "256", "4111 1111 ", "1111"])
    )
)
def test_patterns_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_long_character_runs_do_not_cause_catastrophic_backtracking():
    text = "a" * 300_000 + " @ " + "9" * 300_000 + " " + "0" * 5000 + ".1.2.3"
    assert [kind for kind, *_ in find_pattern_spans(text)] == ["ip"]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 6, 2, 6, 5] * 4)
    emissions = rng.normal(0, 4, (lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    best_paths = [
        max(
            product(range(3), repeat=len(seq_emissions)),
            key=lambda p: path_score(seq_emissions, transitions, p),
        )
        for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1])
    ]
    labels = crf.viterbi(emissions, lengths, transitions)
    assert labels.tolist() == np.concatenate(best_paths).tolist()
    pruned_mask = ~crf.in_doubt(emissions, transitions)
    assert pruned_mask.any() and (labels[pruned_mask] == crf.OUTSIDE_LABEL).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 4])
    features = rng.integers(5, size=(8, 2))
    labels = rng.integers(3, size=8)
    parameters = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    directions = [rng.normal(size=values.shape) for values in parameters]

    def loss(step):
        weights, transitions = (
            values + step * direction
            for values, direction in zip(parameters, directions)
        )
        total = 0
        for indices in np.split(np.arange(8), np.cumsum(lengths)[:-1]):
            emissions = weights[features[indices]].sum(axis=1)
            scores = [
                path_score(emissions, transitions, p)
                for p in product(range(3), repeat=len(indices))
            ]
            total += np.logaddexp.reduce(scores) - path_score(
                emissions, transitions, labels[indices]
            )
        return total

    gradients = crf.compute_gradients(*parameters, features, labels, lengths)
    directional_derivative = sum(
        (grad * direction).sum() for grad, direction in zip(gradients, directions)
    )
    assert directional_derivative == pytest.approx(
        (loss(1e-6) - loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_tagger_detects_held_out_spans(spark, tagger, monkeypatch):
    rows = generate_labelled_examples(spark, 800, seed=1).collect()
    predictions = tagger.spans([row.text for row in rows])
    actual = {(idx, *span) for idx, spans in enumerate(predictions) for span in spans}
    expected = {(idx, *span) for idx, row in enumerate(rows) for span in row.spans}
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))

    monkeypatch.setattr(crf, "in_doubt", lambda scores, _: np.ones(len(scores), bool))
    assert tagger.spans([row.text for row in rows]) == predictions


def test_sample_matches_reference_with_few_false_positives(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    extra_findings = []
    for row in queries.personal_data(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert row.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        for span in set(row.spans.split(",")) - {"", *serialized}:
            kind, start, end = span.split(":")
            extra_findings.append((kind, text[int(start) : int(end)]))
    assert not texts and extra_findings
    assert all(kind == "secret" and len(value) >= 16 for kind, value in extra_findings)


def test_redacts_pii_at_end_of_long_text(spark, tagger):
    prefix = "😀 " + generate_text(0, 60_000)
    text = (
        f"{prefix}. Ask Dr. Alan Smithee at 221 Quill Street, or call 555-123-4567. Write to "
        'a.b@example.org from 10.0.0.1, with token = "3fdf5a35c7b8d733c0b5c7d364eda8ac" or '
        "+4111 1111 1117."
    )
    assert collect_sorted_rows(
        pii.redact_pii(make_documents_df(spark, [(1, text)]), tagger), "text"
    )[0][0] == (
        f"{prefix}. Ask Dr. [NAME] at [ADDRESS], or call [TELEPHONE]. Write to "
        '[EMAIL] from [IP], with token = "[SECRET]" or [PHONE].'
    )


def test_edge_case_rows_without_pii_are_unchanged(odd_documents, no_documents, tagger):
    assert_same_rows(
        pii.redact_pii(odd_documents, tagger).collect(), odd_documents.collect()
    )
    spans = collect_sorted_rows(pii.detect_pii(odd_documents, tagger), "pii_spans")
    assert spans == [([],)] * len(EDGE_CASE_DOCUMENTS)
    assert pii.redact_pii(no_documents, tagger).collect() == []


def test_tagger_trained_on_empty_input_returns_no_spans(spark):
    assert pii.train_tagger(generate_labelled_examples(spark, 0)).spans(
        ["Dr. Who", ""]
    ) == [[], []]
