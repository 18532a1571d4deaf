"""Detect and redact personally identifiable information (PII).

Regular expressions detect fixed-format PII. A conditional random field (CRF) over word shapes
detects context-dependent PII, such as names, street addresses, birth dates and credentials. Both
run in a single pass over each full text, with no shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm import crf
from epimart.llm.batches import map_text_batches, text_or_empty
from epimart.llm.pii_patterns import Span, find_pattern_spans
from epimart.llm.word_shapes import (
    CONTEXT_RADIUS,
    ShapeTokenizer,
    Tokens,
    build_type_features,
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_TOKENS_PER_BATCH = 1 << 12


class PiiTagger:
    """A trained CRF with BIO labels: 2k + 1 begins a `kinds[k]` span and 2k + 2 continues it."""

    def __init__(
        self, kinds: list[str], weights: np.ndarray, transitions: np.ndarray
    ) -> None:
        self.kinds = kinds
        self._transitions = transitions
        self._reader = ShapeTokenizer()
        self._scores_by_distance = (
            weights[build_type_features()].sum(axis=2).astype(np.float32)
        )

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return the PII spans on each text's Viterbi path."""
        tokens = self._reader.tokens(texts)
        labels = self._best_labels(tokens)
        spans_by_text = [[] for _ in texts]
        for token_idx in np.flatnonzero(labels[tokens.slot]):
            slot = tokens.slot[token_idx]
            spans = spans_by_text[tokens.text[token_idx]]
            kind_idx, is_continuation = divmod(labels[slot] - 1, 2)
            extends_previous = (
                is_continuation and (labels[slot - 1] - 1) // 2 == kind_idx
            )
            start = spans.pop()[1] if extends_previous else int(tokens.start[token_idx])
            spans.append((self.kinds[kind_idx], start, int(tokens.end[token_idx])))
        return spans_by_text

    def _best_labels(self, tokens: Tokens) -> np.ndarray:
        """Predict a label for every slot, keeping only ambiguous tokens' scores across batches."""
        types = tokens.types
        labels = np.full(len(tokens.types), crf.OUTSIDE_LABEL)
        slots, emissions = [], []
        for start in range(
            CONTEXT_RADIUS, len(types) - CONTEXT_RADIUS, _TOKENS_PER_BATCH
        ):
            stop = min(start + _TOKENS_PER_BATCH, len(types) - CONTEXT_RADIUS)
            scores = np.zeros((stop - start, len(self._transitions)), np.float32)
            for offset, scores_by_type in enumerate(
                self._scores_by_distance, start=-CONTEXT_RADIUS
            ):
                scores += scores_by_type.take(
                    types[start + offset : stop + offset], axis=0
                )
            is_ambiguous = crf.in_doubt(scores, self._transitions) & (
                types[start:stop] > 0
            )
            slots.append(start + np.flatnonzero(is_ambiguous))
            emissions.append(scores[is_ambiguous])
        if sum(map(len, slots)):
            slots = np.concatenate(slots)
            run_lengths = np.diff(
                np.flatnonzero(np.diff(slots, prepend=-1, append=-1) != 1)
            )
            labels[slots] = crf.viterbi(
                np.concatenate(emissions), run_lengths, self._transitions
            )
        return labels


def train_tagger(examples: DataFrame, max_examples: int = 10_000) -> PiiTagger:
    """Train a tagger on short labelled passages with `text` and `spans` (`kind`, `start`, `end`).

    Uses the `max_examples` rows with the lowest hashes, so the sample is independent of row order.
    Null texts and spans are treated as empty. A tagger trained without any spans detects nothing.
    """
    passages = examples.select(text_or_empty("text").alias("text"), "spans")
    rows = passages.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    spans = [
        (text_idx, span["kind"], span["start"], span["end"])
        for text_idx, row in enumerate(rows)
        for span in row["spans"] or []
        if span and None not in tuple(span)
    ]
    kinds = sorted({kind for _, kind, _, _ in spans})
    tokens = ShapeTokenizer().tokens([row["text"] for row in rows])
    bounds = np.searchsorted(tokens.text, np.arange(len(rows) + 1))

    labels = np.full(len(tokens.text), crf.OUTSIDE_LABEL)
    for text_idx, kind, start, end in spans:
        text_tokens = np.arange(bounds[text_idx], bounds[text_idx + 1])
        span_tokens = text_tokens[
            (tokens.start[text_tokens] < end) & (tokens.end[text_tokens] > start)
        ]
        labels[span_tokens] = 2 * kinds.index(kind) + 2
        labels[span_tokens[:1]] -= 1

    feature_ids = build_type_features()
    context_features = [
        table[tokens.types[tokens.slot + offset]]
        for offset, table in enumerate(feature_ids, -CONTEXT_RADIUS)
    ]
    weights_shape = feature_ids.max() + 1, 2 * len(kinds) + 1
    return PiiTagger(
        kinds,
        *crf.fit(np.hstack(context_features), labels, np.diff(bounds), weights_shape),
    )


def detect_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add or replace `pii_spans`, holding each span's `kind`, `start`, `end` and `by_pattern`.

    Offsets are code points in `text`, with an exclusive end. Spans are sorted by start, then by
    kind in `PATTERN_KINDS` order, with tagger spans last. All pattern matches are kept, even when
    different kinds overlap; a tagger span is dropped if a pattern match contains it. Null or empty
    text has no spans. Rows are processed independently, and other columns are unchanged.
    """
    spans = map_text_batches(
        "text", _SPANS_SCHEMA, lambda texts: _find_all_spans(texts, tagger)
    )
    return documents.withColumn("pii_spans", spans)


def redact_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each `detect_pii` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder named after the first span. Null text, text
    without PII and all other columns are unchanged.
    """

    def redact_batch(texts: list[str]) -> list[str]:
        return list(map(_mask_spans, texts, _find_all_spans(texts, tagger)))

    redacted = F.when(
        F.isnotnull("text"), map_text_batches("text", "string", redact_batch)
    )
    return documents.withColumn("text", redacted)


def _find_all_spans(
    texts: list[str], tagger: PiiTagger
) -> list[list[tuple[str, int, int, bool]]]:
    spans_by_text = []
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        candidates = [(*span, True) for span in find_pattern_spans(text)] + [
            (*s, False) for s in tagger_spans
        ]
        spans, max_pattern_end = [], 0
        for kind, start, end, by_pattern in sorted(
            candidates, key=lambda span: span[1]
        ):
            if by_pattern or end > max_pattern_end:
                spans.append((kind, start, end, by_pattern))
            if by_pattern:
                max_pattern_end = max(max_pattern_end, end)
        spans_by_text.append(spans)
    return spans_by_text


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
