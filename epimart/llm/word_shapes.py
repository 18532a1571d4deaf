"""Vectorized tokenization and word-shape features for batches of texts.

A token is a run of letters and digits, or any other single visible character. Its *type* combines
its shape (case and digit pattern plus a length class, or the punctuation mark), the separator
that precedes it, and its cue-word class, if any.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epimart.llm.batches import all_characters, to_code_points, lengths_to_offsets

# Number of tokens on each side that contribute to a token's features.
CONTEXT_RADIUS = 4

# Words that often appear in or near personal data (PII), grouped by class.
CUE_WORDS = {
    "title": "mr mrs ms mx dr prof mme mlle herr frau sra srta",
    "salutation": "dear regards sincerely attn",
    "name": "name surname patient applicant",
    "given_name": """
        ahmed alice andrew carlos daniel david elizabeth emily emma fatima james jennifer jessica
        john joseph laura linda maria mary matthew michael olivia patricia priya robert sarah sophie
        susan thomas william yuki""",
    "street": "street avenue ave road rd lane boulevard blvd drive",
    "birth": "born birth birthday birthdate dob",
    "month": """
        january february march april may june july august september october november december""",
    "phone": "phone telephone tel mobile fax call",
    "account": "ssn passport iban account taxpayer",
    "secret": "password passwd secret token key apikey bearer",
    "link": "is on at number no",
}

_PUNCTUATION = ".,-():=\"'/+_#"
_LENGTH_CLASSES = np.searchsorted([1, 2, 3, 4, 5, 8, 11, 19, 20], np.arange(22))

# Character class bit flags. A word's flags are the bitwise OR of its characters' flags.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SIGN = 8
_NEWLINE = 16
_WORD_CHAR_MASK = _LOWER | _UPPER | _DIGIT

# Form ids: 0 is a text boundary, 1-7 are word flags, 8 is any other symbol, then `_PUNCTUATION`.
_NUM_FORMS = _SIGN + 1 + len(_PUNCTUATION)
_NUM_SEPARATOR_TYPES = 3
_TOKEN_TYPE_DIMS = (
    len(CUE_WORDS) + 1,
    _NUM_FORMS,
    _LENGTH_CLASSES.max() + 1,
    _NUM_SEPARATOR_TYPES,
)


class Tokens(NamedTuple):
    """Tokens of a batch. `start` and `end` are code point offsets into the text at index `text`.

    `types[slot]` gives the token types. Each text is padded with `CONTEXT_RADIUS` boundary types,
    so no context window spans two texts.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    slot: np.ndarray
    types: np.ndarray


def build_type_features() -> np.ndarray:
    """Return the cue, coarse-shape and fine-shape feature ids per context position and type."""
    cue, form, length, separator = np.unravel_index(
        np.arange(np.prod(_TOKEN_TYPE_DIMS)), _TOKEN_TYPE_DIMS
    )
    coarse = cue.max() + 1 + form * _NUM_SEPARATOR_TYPES + separator
    fine = (
        coarse.max()
        + 1
        + np.ravel_multi_index((form, length, separator), _TOKEN_TYPE_DIMS[1:])
    )
    positions = np.arange(2 * CONTEXT_RADIUS + 1)[:, None, None]
    return np.stack([cue, coarse, fine], axis=1) + positions * (fine.max() + 1)


class ShapeTokenizer:
    """Word-shape tokenizer. Lookup tables are built lazily in the process that first uses it."""

    def tokens(self, texts: list[str]) -> Tokens:
        """Tokenize the texts and return all tokens in order."""
        code_points = to_code_points("\n" + "\n".join(texts) + "\n")
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        flags = self._flags.take(code_points)
        in_word = flags & _WORD_CHAR_MASK > 0
        is_symbol = flags == _SIGN
        start = np.flatnonzero(is_symbol[1:] | (in_word[1:] & ~in_word[:-1])) + 1
        end = np.flatnonzero(is_symbol[:-1] | (in_word[:-1] & ~in_word[1:])) + 1

        # The span between consecutive token starts covers a token and its trailing whitespace.
        span_flags = np.bitwise_or.reduceat(flags, start)
        punctuation_id = self._mark_numbers.take(code_points[start], mode="clip")
        form = (span_flags & (_WORD_CHAR_MASK | _SIGN)) + punctuation_id
        separator = np.where(
            np.roll(span_flags, 1) & _NEWLINE, 2, np.roll(end, 1) != start
        )
        length = _LENGTH_CLASSES.take(end - start, mode="clip")
        type_parts = self._cues(code_points, start, end), form, length, separator

        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
        )
        slot = np.arange(len(start)) + (text_idx + 1) * CONTEXT_RADIUS
        types = np.zeros(len(start) + (len(texts) + 1) * CONTEXT_RADIUS, np.intp)
        types[slot] = np.ravel_multi_index(type_parts, _TOKEN_TYPE_DIMS)
        return Tokens(
            text_idx,
            start - text_starts[text_idx],
            end - text_starts[text_idx],
            slot,
            types,
        )

    def _cues(
        self, code_points: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Look up each token's cue class, slicing one buffer into alternating tokens and gaps."""
        lowercased = np.minimum(code_points, 127).astype(np.uint8) | 0x20
        offsets = np.append(np.stack([start, end], axis=1), len(code_points))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(lowercased)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        words, class_ids = self._cue_table
        return class_ids[pc.index_in(slices, words).fill_null(-1).to_numpy()[::2]]

    @cached_property
    def _cue_table(self) -> tuple[pa.Array, np.ndarray]:
        cue_classes = enumerate(CUE_WORDS.values(), start=1)
        class_by_word = {
            word.encode(): class_id
            for class_id, words in cue_classes
            for word in words.split()
        }
        return pa.array(list(class_by_word), pa.large_binary()), np.array(
            [*class_by_word.values(), 0]
        )

    @cached_property
    def _mark_numbers(self) -> np.ndarray:
        return np.array(
            [_PUNCTUATION.find(chr(code_point)) + 1 for code_point in range(128)],
            np.uint8,
        )

    @cached_property
    def _flags(self) -> np.ndarray:
        characters = all_characters()
        flags = np.full(len(characters), _SIGN, np.uint8)
        flags[np.char.isalpha(characters)] = _LOWER
        flags[np.char.isupper(characters)] = _UPPER
        flags[np.char.isdigit(characters)] = _DIGIT
        flags[np.char.isspace(characters)] = 0
        flags[ord("\n")] = _NEWLINE
        return flags
