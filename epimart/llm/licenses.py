"""License notice detection using conditional compression.

A block of text compresses best when the dictionary contains the license it quotes. Each candidate
block is therefore compressed with every template as a Zstandard raw dictionary, and the templates
are ranked by bytes saved. Compression cannot distinguish version 2 from version 3, so the
top-ranked templates are verified with a word-level diff, which is included in the output.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import map_text_batches
from epimart.llm.license_templates import default_templates

# Words that indicate a different license or negate a grant. A match is rejected if one of them is
# added or missing, or if the text omits a number in the template or a word of its license id.
DISTINGUISHING_WORDS = frozenset(
    """affero lesser library nc nd sa noncommercial noderivatives noderivs sharealike
    no non not never neither""".split()
)
# Words that negate a notice when they appear just before it; "t" is the last token of "isn't".
_NEGATION_WORDS = frozenset("not never t".split())

# A candidate block is a sequence of three-word template phrases at most _GAP_WORDS words apart,
# extended by _MARGIN_WORDS words on each side.
_PHRASE_WORDS = 3
_GAP_WORDS = 12
_MARGIN_WORDS = 4
_BLOCK_CACHE_SIZE = 2048
_COMPRESSION_LEVEL = 12

_WORD_PATTERN = re.compile("[A-Za-z0-9]+")
_NORMALIZATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

_FINDINGS_SCHEMA = """array<struct<license: string, start: int, end: int, bytes_saved: int,
    similarity: double, differences: array<struct<expected: string, found: string>>>>"""


class LicenseFinding(NamedTuple):
    """A verified template match, with its span in the text and its diff against the template."""

    license: str
    start: int
    end: int
    bytes_saved: int
    similarity: float
    differences: list[tuple[str, str]]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.8,
    winners: int = 8,
) -> DataFrame:
    """Add or replace `license_findings` (in text order) and `licenses` (sorted distinct ids).

    `templates` are (license id, template text) pairs, each at least three words long. Words are
    runs of ASCII letters and digits, so case, punctuation, comment markers and line breaks are
    ignored. The top `winners` templates by bytes saved are diffed against each block, and match if
    their `similarity` (twice the matched word count divided by the combined word count) is at least
    `min_similarity`. If none match, the remaining templates are tried. The longest match, weighted
    by similarity, is reported, with ties broken by template order, and the rest of the block is
    rescanned. `start` and `end` are code point offsets into `text`, with `end` exclusive.

    Null or empty text produces no findings. Each row is scanned in full and independently, other
    columns are preserved, and no shuffle is required.
    """
    scanner = LicenseScanner(templates or default_templates(), min_similarity, winners)
    findings = map_text_batches(
        "text", _FINDINGS_SCHEMA, lambda texts: [scanner.scan(text) for text in texts]
    )
    license_ids = F.sort_array(F.array_distinct(findings["license"]))
    return documents.withColumns(
        {"licenses": license_ids, "license_findings": findings}
    )


class LicenseScanner:
    """Scans individual texts for license notices. Compressors are built lazily on first use."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_similarity: float, winners: int
    ) -> None:
        self._templates = [(license_id, _words(text)) for license_id, text in templates]
        if any(len(words) < _PHRASE_WORDS for _, words in self._templates):
            raise ValueError(f"a template needs at least {_PHRASE_WORDS} words")
        self._min_similarity = min_similarity
        self._winners = winners
        self._reach = (
            2 * max(len(words) for _, words in self._templates) + _MARGIN_WORDS
        )
        self._known: dict[tuple[str, ...], list[LicenseFinding]] = {}

    def scan(self, text: str) -> list[LicenseFinding]:
        """Return the license findings in `text`."""
        findings = []
        if blocks := self._candidate_blocks(text):
            spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
            words = _words(text)
            for block_start, block_end in blocks:
                for finding in self._scan_block(tuple(words[block_start:block_end])):
                    first_span = spans[block_start + finding.start]
                    last_span = spans[block_start + finding.end - 1]
                    findings.append(
                        finding._replace(start=first_span[0], end=last_span[1])
                    )
        return findings

    def ranked(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) pairs for a block, by bytes saved descending."""
        block = _join_with_padding(words).encode()
        baseline, *sizes = (
            len(compressor.compress(block)) for compressor in self._compressors
        )
        return sorted(
            enumerate(baseline - size for size in sizes), key=lambda pair: -pair[1]
        )

    def _candidate_blocks(self, text: str) -> list[list[int]]:
        """Return the [start, end) word offsets of each candidate block."""
        normalized = _join_with_padding(_words(text))
        blocks, n_words, prev_end = [], 0, 0
        for end, _ in self._phrases.iter(normalized):
            n_words = n_words + normalized.count(" ", prev_end, end)
            prev_end = end
            phrase_start = n_words - _PHRASE_WORDS
            if blocks and phrase_start <= blocks[-1][1] - _MARGIN_WORDS + _GAP_WORDS:
                blocks[-1][1] = n_words + _MARGIN_WORDS
            else:
                blocks.append(
                    [max(0, phrase_start - _MARGIN_WORDS), n_words + _MARGIN_WORDS]
                )
        return blocks

    def _scan_block(self, words: tuple[str, ...]) -> Iterator[LicenseFinding]:
        """Scan a block in linear time, using windows whose overlap exceeds the longest match."""
        prev_end = 0
        for start in range(0, len(words), self._reach):
            offset = max(prev_end, start - _MARGIN_WORDS)
            window = words[offset : start + 2 * self._reach]
            for finding in _shift_findings(self._identify(window), offset):
                if start <= finding.start < start + self._reach:
                    prev_end = finding.end
                    yield finding

    def _identify(self, words: tuple[str, ...]) -> list[LicenseFinding]:
        if words in self._known:
            return self._known[words]
        if next(self._phrases.iter(_join_with_padding(words)), None) is None:
            return []
        findings = []
        if best := self._best(words):
            trailing = _shift_findings(self._identify(words[best.end :]), best.end)
            negations = _NEGATION_WORDS.intersection(
                words[max(0, best.start - 2) : best.start]
            )
            findings = [
                *self._identify(words[: best.start]),
                *([] if negations else [best]),
                *trailing,
            ]
        if len(self._known) >= _BLOCK_CACHE_SIZE:
            self._known.clear()
        self._known[words] = findings
        return findings

    def _best(self, words: tuple[str, ...]) -> LicenseFinding | None:
        """Return the best match among the top-ranked templates, falling back to the rest."""
        ranking = self.ranked(words)
        block_words = set(words)
        for candidates in (ranking[: self._winners], ranking[self._winners :]):
            matches = (
                self._confirm(words, template_idx, bytes_saved)
                for template_idx, bytes_saved in sorted(candidates)
                if self._may_confirm(block_words, template_idx)
            )
            if best := max(filter(None, matches), key=_match_score, default=None):
                return best
        return None

    def _may_confirm(self, block_words: set[str], template_idx: int) -> bool:
        """Check whether an order-independent upper bound on similarity meets the threshold."""
        _, template = self._templates[template_idx]
        n_shared = sum(word in block_words for word in template)
        return 2 * n_shared / (len(template) + n_shared) >= self._min_similarity

    def _confirm(
        self, words: tuple[str, ...], template_idx: int, bytes_saved: int
    ) -> LicenseFinding | None:
        license_id, template = self._templates[template_idx]
        runs = SequenceMatcher(
            None, template, words, autojunk=False
        ).get_matching_blocks()[:-1]
        # Trim short runs at either end that are too far from the rest to be part of the notice.
        while len(runs) > 1 and runs[1].b - runs[0].b > 2 * runs[0].size + 2:
            del runs[0]
        while (
            len(runs) > 1
            and runs[-1].b - runs[-2].b - runs[-2].size > runs[-1].size + 2
        ):
            del runs[-1]
        if not runs:
            return None

        start, end = runs[0].b, runs[-1].b + runs[-1].size
        differences, template_pos, text_pos = [], 0, start
        for a, b, size in [*runs, (len(template), end, 0)]:
            if (a, b) != (template_pos, text_pos):
                differences.append((template[template_pos:a], words[text_pos:b]))
            template_pos, text_pos = a + size, b + size
        missing = {word for expected, _ in differences for word in expected}
        added = {word for _, found in differences for word in found}
        similarity = 2 * sum(run.size for run in runs) / (len(template) + end - start)
        id_mismatch = not missing.isdisjoint(_words(license_id)) or not all(
            map(str.isalpha, missing)
        )
        if (
            similarity < self._min_similarity
            or id_mismatch
            or (missing | added) & DISTINGUISHING_WORDS
        ):
            return None
        formatted_diffs = [
            (" ".join(expected), " ".join(found)) for expected, found in differences
        ]
        return LicenseFinding(
            license_id, start, end, bytes_saved, similarity, formatted_diffs
        )

    @cached_property
    def _phrases(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for _, words in self._templates:
            for start in range(len(words) - _PHRASE_WORDS + 1):
                automaton.add_word(
                    _join_with_padding(words[start : start + _PHRASE_WORDS])
                )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """A baseline compressor with no dictionary, followed by one compressor per template."""
        raw_type = zstandard.DICT_TYPE_RAWCONTENT
        # Zstandard ignores dictionaries shorter than 8 bytes.
        contents = [
            _join_with_padding(words).encode().rjust(8) for _, words in self._templates
        ]
        dictionaries = [
            None,
            *(
                zstandard.ZstdCompressionDict(data, dict_type=raw_type)
                for data in contents
            ),
        ]
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
            for dictionary in dictionaries
        ]


def _words(text: str) -> list[str]:
    return text.encode().translate(_NORMALIZATION_TABLE).decode().split()


def _join_with_padding(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _shift_findings(
    findings: list[LicenseFinding], offset: int
) -> list[LicenseFinding]:
    return [
        finding._replace(start=finding.start + offset, end=finding.end + offset)
        for finding in findings
    ]


def _match_score(finding: LicenseFinding) -> float:
    """Score a match by its length, with a steep penalty for differences from the template."""
    return (finding.end - finding.start) * finding.similarity**3
