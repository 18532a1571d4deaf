"""Test language identification on held-out documents and against a naive Bayes reference."""

import zlib

import numpy as np
import pytest

from epimart.llm import language, queries
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, read_sample_rows
from tests.support import collect_sorted_rows


def get_feature_buckets(text, features=language.NGramFeatures()):
    buckets = np.concatenate([buckets for buckets, _ in features.sparse_rows([text])])
    return buckets[buckets < features.buckets]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_features_are_ngrams_of_normalized_text():
    assert len(get_feature_buckets("Ab")) == len(" ab ") + 3 + 2 + 1
    assert (
        get_feature_buckets("Ab, 12\n cd!").tolist()
        == get_feature_buckets("ab cd").tolist()
    )


def test_scores_match_per_document_naive_bayes_posteriors(spark):
    train_rows = [
        (1, "abab baba", "x"),
        (2, "abba", "x"),
        (3, "abc cab", "y"),
        (4, "123", "z"),
    ]
    model = language.train_language_model(
        make_documents_df(spark, train_rows), smoothing=0.5
    )
    test_texts = ["a", "cab", "b a", "q", "ab"]
    scores = np.log([[2 / 3], [1 / 3]]).repeat(len(test_texts), axis=1)
    for idx, label in enumerate("xy"):
        train_buckets = np.concatenate(
            [get_feature_buckets(text) for _, text, lang in train_rows if lang == label]
        )
        counts = np.bincount(train_buckets, minlength=model.features.buckets) + 0.5
        scores[idx] += [
            np.log(counts[get_feature_buckets(text)] / counts.sum()).sum()
            for text in test_texts
        ]
    posteriors = np.exp(scores) / np.exp(scores).sum(axis=0)
    actual = language.identify_language(
        make_documents_df(spark, enumerate(test_texts)).coalesce(1), model
    ).collect()
    assert [row.lang_pred for row in actual] == [
        "xy"[best] for best in scores.argmax(axis=0)
    ]
    assert [row.score for row in actual] == pytest.approx(
        posteriors.max(axis=0), abs=1e-5
    )


def test_edge_case_rows_get_expected_languages(odd_documents):
    predictions = language.identify_language(
        odd_documents, language.train_language_model(odd_documents)
    )
    rows = collect_sorted_rows(
        predictions, "doc_id", "text", "lang", "lang_pred", "score"
    )
    assert predictions.columns == odd_documents.columns and len(rows) == len(
        EDGE_CASE_DOCUMENTS
    )
    for doc_id, text, lang, predicted, score in rows:
        if not text or doc_id in (32, 33):
            assert (predicted, score) == ("und", 0.0)
        else:
            assert (
                predicted in ([lang] if lang else ["aa", "bb", "cc"]) and 0 < score <= 1
            )


def test_ties_are_broken_alphabetically(spark):
    duplicates_df = make_documents_df(spark, [(1, "same", "y"), (2, "same", "x")])
    predictions = language.identify_language(
        duplicates_df, language.train_language_model(duplicates_df)
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("x", 0.5)] * 2


def test_model_trained_on_empty_input_predicts_undetermined(
    odd_documents, no_documents
):
    model = language.train_language_model(no_documents)
    assert set(
        collect_sorted_rows(
            language.identify_language(odd_documents, model), "lang_pred"
        )
    ) == {("und",)}
    assert language.identify_language(no_documents, model).count() == 0


def test_raises_when_matrix_is_too_large_to_broadcast(odd_documents):
    with pytest.raises(ValueError, match="too many languages"):
        language.train_language_model(
            odd_documents, language.NGramFeatures(hash_bits=24)
        )
