"""Normalization and pre-tokenization, the steps of a tokenizer file that precede the BPE merges."""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from epimart.llm.batches import lengths_to_offsets

# Default word pattern of a `ByteLevel` step, used when the tokenizer file does not specify one.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Variant that drops whitespace and splits digits, used by tokenizers with an end-of-word suffix.
NO_WHITESPACE_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)

_NON_LATIN1 = re.compile(r"[^\x00-\xff]")
_WHITESPACE_CHARS = filter(
    str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))
)
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


def split_before_whitespace(texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into chunks that can be pre-tokenized independently.

    Returns the chunks and the index of each text's first chunk, followed by the total chunk count.
    A chunk ends where a space or newline follows a non-whitespace character. No supported step
    looks across such a boundary, so identical chunks produce the same words in any context.
    """
    encoded = list(map(str.encode, texts))
    data = b"".join(encoded)
    text_offsets = lengths_to_offsets(list(map(len, encoded)))
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = (byte_values[1:] == ord(" ")) | (byte_values[1:] == ord("\n"))
    space_positions = np.flatnonzero(is_boundary)
    is_boundary[
        space_positions[_IS_WHITESPACE_LAST_BYTE[byte_values[space_positions - 1]]]
    ] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    chunks = pa.LargeStringArray.from_buffers(len(chunk_offsets) - 1, *buffers)
    return chunks, chunk_offsets.searchsorted(text_offsets)


class Pretokenizer:
    """Splits text into words as configured by a byte-level `tokenizers` file.

    Unicode versions disagree on the properties of newer characters, such as whether one is a letter
    or a combining mark. Text containing a character unassigned in Unicode 3.2 therefore falls back
    to the `tokenizers` library and its Unicode tables. All other text uses Python's tables, which
    produces the same words much faster.
    """

    def __init__(self, config: dict) -> None:
        self._steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        self._normalizers = [
            _build_normalizer(step) for step in _flatten_steps(config["normalizer"])
        ]
        self._word = regex.compile(
            _get_word_pattern(_flatten_steps(config["pre_tokenizer"]))
        )

    def words(self, text: str) -> list[str]:
        """Normalize `text` and split it into words. It must not contain special tokens."""
        non_latin1_chars = not text.isascii() and _NON_LATIN1.findall(text)
        if non_latin1_chars and any(
            unicodedata.ucd_3_2_0.category(char) == "Cn" for char in non_latin1_chars
        ):
            return self._words_by_library_tables(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)

    def _words_by_library_tables(self, text: str) -> list[str]:
        if self._steps["normalizer"]:
            text = self._library.normalizer.normalize_str(text)
        pretokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pretokens]

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        return tokenizers.Tokenizer.from_str(
            json.dumps({**self._steps, "model": empty_model})
        )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        children = step.get("normalizers") or step.get("pretokenizers") or []
        return [leaf for child in children for leaf in _flatten_steps(child)]
    return [step] if step else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # `tokenizers` lowercases each character independently, so it never emits a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            whitespace = regex.compile(r"\s+")
            # Fast path: the only whitespace character in printable text is the ASCII space.
            return lambda t: (
                t if t.isprintable() and "  " not in t else whitespace.sub(" ", t)
            )
    raise ValueError(f"unsupported normalizer: {step}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (BYTE_LEVEL_WORD_PATTERN, NO_WHITESPACE_WORD_PATTERN):
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
