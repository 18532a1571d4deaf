"""Test license detection on notices injected into synthetic text."""

import textwrap

import pytest

from epimart.llm import queries
from epimart.llm.license_templates import default_templates
from epimart.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

SCANNER = LicenseScanner(default_templates(), min_similarity=0.8, winners=8)

SAMPLE_NOTICES = {
    "Apache-2.0": "under the apache license, version 2.0",
    "CC-BY-NC-4.0": "under cc by-nc 4.0",
    "GPL-3.0": "under the gnu general public license, version 3",
    "LicenseRef-All-Rights-Reserved": "all rights reserved",
    "MIT": "under the mit license",
}


def detect_licenses(text):
    return [finding.license for finding in SCANNER.scan(text)]


def test_each_template_is_distinguished_from_similar_licenses_in_wrapped_comment():
    for seed, (name, template) in enumerate(default_templates()):
        comment = textwrap.fill(template.upper(), 40, subsequent_indent=" * ")
        text = (
            f"😀 {generate_text(seed, 30, 'cc')}\n{comment}\n{generate_text(seed, 30)}"
        )
        (finding,) = SCANNER.scan(text)
        assert (finding.license, finding.similarity, finding.differences) == (
            name,
            1.0,
            [],
        )
        assert text[finding.start : finding.end] == comment.rstrip(".:")


def test_reports_differences_from_template():
    template = next(text for name, text in default_templates() if name == "MIT")
    (finding,) = SCANNER.scan(
        template.replace("any person", "any firm").replace("sublicense, ", "")
    )
    assert (finding.license, finding.differences) == (
        "MIT",
        [("person", "firm"), ("sublicense", "")],
    )


@pytest.mark.parametrize(
    "text",
    [
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU General Public License, version 4.",
        "The general public may obtain a copy of this under the counter.",
        "She studied at MIT and drives under the license of her father.",
    ],
)
def test_near_misses_are_not_detected(text):
    assert detect_licenses(text) == []


@pytest.mark.parametrize(
    "mention",
    [
        "Photo under a Creative Commons Attribution 2.0 license",
        "Fonts under the terms of the GNU General Public License",
    ],
)
def test_detects_notice_next_to_unmatched_license_mention(mention):
    assert detect_licenses(mention) == []
    for name in ("MIT", "LicenseRef-All-Rights-Reserved"):
        assert detect_licenses(f"{mention}; code {SAMPLE_NOTICES[name]}.") == [name]
        assert detect_licenses(f"Code {SAMPLE_NOTICES[name]}. {mention}.") == [name]


def test_consecutive_notices_are_detected_separately():
    templates = default_templates()
    assert detect_licenses("\n".join(text for _, text in templates)) == [
        name for name, _ in templates
    ]


def test_sample_matches_substring_search(spark, sample_dir):
    def reference_licenses(text):
        return [
            name for name, notice in SAMPLE_NOTICES.items() if notice in text.lower()
        ]

    expected = [
        (row["doc_id"], reference_licenses(row["text"]))
        for row in read_sample_rows("documents")
    ]
    actual = queries.license_notices(spark, sample_dir)
    assert_same_rows(collect_sorted_rows(actual, "doc_id", "licenses"), expected)


def test_edge_case_rows_are_fully_scanned_with_custom_templates(spark, no_documents):
    injected_row = (
        99,
        generate_text(0, 80_000) + " For internal use only. For internal use only.",
    )
    corpus = make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, injected_row])
    scanned = scan_licenses(corpus, [(name, "for internal use only") for name in "AB"])
    expected = [(id_, []) for id_, *_ in EDGE_CASE_DOCUMENTS] + [(99, ["A"])]
    assert_same_rows(collect_sorted_rows(scanned, "doc_id", "licenses"), expected)
    assert scan_licenses(no_documents).collect() == []
