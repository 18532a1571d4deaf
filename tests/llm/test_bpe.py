"""Test BPE encoding and decoding against the `tokenizers` library as a reference."""

import json
import os
import struct
import unicodedata
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from epimart.llm import bpe, queries
from epimart.llm.merge_tree import MergeTable
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, read_sample_rows
from tests.support import assert_same_rows, collect_sorted_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aAΣß'sİ9½ \n\t\x1c\x85\xa0 ́࢘😀",
    "<|endoftext|>",
    "'ll",
    "  ",
    "é ",
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def pair(request):
    path = get_tokenizer_path(request.param)
    return bpe.Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(pair, texts):
    tokenizer, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    packed = tokenizer.encode(texts)
    assert [
        np.frombuffer(ids, bpe.PACKED_ID_DTYPE).tolist() for ids in packed
    ] == expected
    ids = np.frombuffer(b"".join(packed), bpe.PACKED_ID_DTYPE)
    lengths = list(map(len, expected))
    assert tokenizer.decode(ids, lengths) == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_arbitrary_text_matches_reference(pair, texts):
    assert_matches_reference_tokenizer(pair, texts)


def test_long_words_and_unicode_3_2_characters_match_reference(pair):
    chars = [
        s for s in map(chr, range(0x3400)) if unicodedata.ucd_3_2_0.category(s) != "Cn"
    ]
    assert_matches_reference_tokenizer(
        pair, ["a" * 3001, "abc" * 700, " ".join(f"x{s} {s}" for s in chars)]
    )


def test_merges_leftmost_lowest_rank_pair_first():
    merges = MergeTable(np.array([(1, 2, 5), (0, 0, 3), (0, 1, 4), (3, 0, 6)]))
    ids, lengths = merges.apply(
        np.array([0, 0, 0, 0, 0, 0, 1, 2, 1]), np.array([5, 3, 1])
    )
    assert (ids.tolist(), lengths.tolist()) == ([3, 6, 0, 5, 1], [2, 2, 1])


def test_sample_token_digests_match_reference(spark, sample_dir):
    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path(WORDS))
    expected = []
    for row in read_sample_rows("documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_digests(spark, sample_dir).collect(), expected)


def test_edge_case_documents_round_trip(odd_documents, no_documents):
    tokenizer = bpe.Tokenizer.from_file(get_tokenizer_path(BYTES))
    expected = [(id_, text or "") for id_, text, *_ in EDGE_CASE_DOCUMENTS]
    two_step_df = bpe.decode(bpe.encode(odd_documents, tokenizer), tokenizer)
    for result_df in (two_step_df, bpe.encode_and_decode(odd_documents, tokenizer)):
        assert_same_rows(collect_sorted_rows(result_df, "doc_id", "decoded"), expected)
    assert bpe.encode(no_documents, tokenizer).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(None,), ([64, None, -3, 10**6, 65],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode(
        encoded_df, bpe.Tokenizer.from_file(get_tokenizer_path(BYTES))
    )
    assert collect_sorted_rows(decoded_df, "decoded") == [("",), ("ab",)]


@pytest.mark.parametrize("step", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_pipeline_step(step):
    config = json.loads(Path(get_tokenizer_path(WORDS)).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="unsupported"):
        bpe.Tokenizer({**config, step: {"type": "Metaspace"}})
