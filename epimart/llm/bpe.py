"""Byte-pair encoding and decoding with the vocabulary of a `tokenizers` JSON file.

No shuffle is required. The vocabulary is serialized to each task, which encodes distinct words and
keeps the results in a size-bounded cache. Texts are never truncated or padded, and no extra tokens
are added.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import (
    iter_bounded_slices,
    lengths_to_offsets,
    map_text_batches,
)
from epimart.llm.merge_tree import MergeTable
from epimart.llm.pretokenizer import Pretokenizer, split_before_whitespace

PACKED_ID_DTYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 << 20

_MAX_CACHE_BYTES = 80 << 20
_BYTES_PER_CACHE_ENTRY = 120
_UNCACHED_CHUNK_BATCH_SIZE = 1 << 16
_SLICE_BYTES = 2 << 20


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    Raises `ValueError` for unsupported definitions rather than producing incorrect token ids.
    """

    def __init__(self, definition: dict) -> None:
        _validate_tokenizer_definition(definition)
        model = definition["model"]
        vocabulary = definition["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _byte_alphabet()

        self._pretokenizer = Pretokenizer(definition)
        self._merges = MergeTable(np.array(merge_rules))
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array([vocabulary[char + suffix] for char in alphabet])
        self._special = special_tokens
        self._special_ids = {
            id_: np.array(id_, PACKED_ID_DTYPE).tobytes()
            for id_ in special_tokens.values()
        }
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._tokens = {
            id_: token for token, id_ in (vocabulary | special_tokens).items()
        }
        self._restores_bytes = definition["decoder"] is not None
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a tokenizer file of up to `MAX_FILE_BYTES`. Executors do not need access to it."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every task")
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed `PACKED_ID_DTYPE` ids. Special tokens map to their own ids."""
        chunks, chunk_offsets = split_before_whitespace(texts)
        chunks = chunks.dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed(distinct_chunks), pa.large_binary()).take(
            chunks.indices
        )
        _, offsets, data = packed.buffers()
        byte_offsets = np.frombuffer(offsets, np.int64)[chunk_offsets].tolist()
        return [data[start:stop].to_pybytes() for start, stop in pairwise(byte_offsets)]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Decode concatenated id sequences of the given `lengths`, skipping unknown ids.

        With a byte-level decoder, this restores the original text. Without a decoder, it returns
        the raw vocabulary tokens separated by spaces.
        """
        out_of_range = (ids < 0) | (ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(ids, mask=out_of_range))
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        token_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_known)[lengths_to_offsets(lengths)],
            tokens.drop_null(),
        )
        joined = pc.binary_join(token_lists, b"" if self._restores_bytes else b" ")
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _packed(self, chunks: list[str]) -> list[bytes]:
        """Return the packed ids of each distinct chunk, using the cache where possible."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        results = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(results) if ids is None]
        for start in range(0, len(cache_misses), _UNCACHED_CHUNK_BATCH_SIZE):
            indices = cache_misses[start : start + _UNCACHED_CHUNK_BATCH_SIZE]
            words = [self._words(chunks[index]) for index in indices]
            ids_by_word = self._merged(
                list(set().union(*words).difference(self._special_ids))
            )
            ids_by_word |= self._special_ids
            for index, chunk_words in zip(indices, words):
                results[index] = self._known[chunks[index]] = ids = b"".join(
                    map(ids_by_word.get, chunk_words)
                )
                self._known_bytes += (
                    len(chunks[index]) + len(ids) + _BYTES_PER_CACHE_ENTRY
                )
        return results

    def _words(self, chunk: str) -> list[str | int]:
        """Pretokenize a chunk into words, replacing each special token with its id."""
        text, *rest = self._special_token.split(chunk)
        words = self._pretokenizer.words(text)
        for token, text in zip(rest[::2], rest[1::2]) if rest else ():
            words += [self._special[token], *self._pretokenizer.words(text)]
        return words

    def _merged(self, words: list[str]) -> dict[str | int, bytes]:
        encoded = list(map(str.encode, words))
        byte_values = np.frombuffer(b"".join(encoded), np.uint8)
        lengths = np.fromiter(map(len, encoded), np.int64)
        symbols = self._inner_ids[byte_values]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final_ids[byte_values[last_indices]]
        ids, counts = self._merges.apply(symbols, lengths)
        packed = ids.astype(PACKED_ID_DTYPE).tobytes()
        offsets = lengths_to_offsets(counts) * PACKED_ID_DTYPE.itemsize
        return {
            word: packed[start:stop]
            for word, (start, stop) in zip(words, pairwise(offsets.tolist()))
        }

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
        token_bytes = [None] * (max(self._tokens) + 1)
        for id_, token in self._tokens.items():
            is_byte_level = self._restores_bytes and char_to_byte.keys() >= set(token)
            token_bytes[id_] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(token_bytes, pa.binary())


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `token_ids`, the ids of the full `text`. Null or empty text gives no ids.

    Rows are encoded independently, and other columns are unchanged.
    """

    def encode_batch(texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(packed, "<i4") for packed in tokenizer.encode(texts)]

    return documents.withColumn(
        "token_ids", map_text_batches("text", "array<int>", encode_batch, _SLICE_BYTES)
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `decoded`, the text of `token_ids`. Null and unknown ids are skipped."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for row_slice in iter_bounded_slices(lengths, _SLICE_BYTES):
                ids = batch[row_slice].flatten().fill_null(-1).to_numpy()
                yield pa.array(tokenizer.decode(ids, lengths[row_slice]), pa.string())

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")("token_ids")
    )


def encode_and_decode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode `text` in one pass, to inspect what a model will be trained on.

    Adds or replaces `packed_ids` (little-endian 32-bit ids, as stored in training files),
    `n_tokens` and `decoded`. Null text is treated as empty.
    """

    def round_trip_batch(texts: list[str]) -> list[tuple[bytes, int, str]]:
        packed = tokenizer.encode(texts)
        lengths = np.fromiter(map(len, packed), np.int64) // PACKED_ID_DTYPE.itemsize
        ids = np.frombuffer(b"".join(packed), PACKED_ID_DTYPE)
        return list(zip(packed, lengths, tokenizer.decode(ids, lengths)))

    return_type = "struct<packed_ids: binary, n_tokens: long, decoded: string>"
    result = map_text_batches("text", return_type, round_trip_batch, _SLICE_BYTES)
    return documents.withColumns(
        {name: result[name] for name in ("packed_ids", "n_tokens", "decoded")}
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next unused one above U+00FF."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(
            f"only BPE models without {', '.join(unsupported_options)} are supported"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder['type']}")
    for token in definition["added_tokens"]:
        is_normalized = token["normalized"] and definition["normalizer"]
        matches_whitespace = (
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
        )
        if is_normalized or matches_whitespace or token["single_word"]:
            raise ValueError(f"unsupported added token: {token}")
