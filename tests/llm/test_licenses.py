"""Test detection of verbatim, rewrapped and modified license notices in synthetic text."""

import textwrap

import pandas as pd
import pytest

from keepwatch.llm import jobs
from keepwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from keepwatch.llm.licenses import LicenseScanner
from tests.llm import corpus
from tests.llm.corpus import (
    by_id,
    documents,
    empty_documents,
    edge_case_documents,
    prose,
)

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def scan_notices(spark, texts, scanner=LicenseScanner()) -> list[list]:
    return [
        row.notices
        for row in scanner.scan(documents(spark, texts)).orderBy("doc_id").collect()
    ]


def test_detects_each_template_with_correct_license_and_exact_span(spark):
    texts = [
        f"{prose(seed)} {template.text} {prose(-seed)}"
        for seed, template in enumerate(TEMPLATES)
    ]
    for template, text, notices in zip(
        TEMPLATES, texts, scan_notices(spark, texts), strict=True
    ):
        actual = [
            (
                notice.license,
                text[notice.span_start : notice.span_end],
                notice.similarity,
                notice.confirmed,
            )
            for notice in notices
        ]
        assert actual == [(template.license, template.text.rstrip("."), 1, True)]
        assert notices[0].saved_bytes > 0


def test_ignores_comment_markers_case_wrapping_and_spelling_variants(spark):
    commented = textwrap.fill(
        MIT.lower(), 50, initial_indent=" * ", subsequent_indent=" * "
    )
    for [notice] in scan_notices(spark, [commented, "Under the MIT Licence."]):
        assert (notice.license, notice.similarity, notice.confirmed) == ("MIT", 1, True)


def test_reports_wording_differences_and_leaves_material_changes_unconfirmed(spark):
    texts = [
        MIT.replace("THE AUTHORS OR", "EXAMPLE CORP OR"),
        MIT.replace("is hereby granted", "is not hereby granted"),
        "Licensed under the Apache License, Version 1.1.",
    ]
    actual = [
        (n.license, n.missing_words, n.added_words, n.confirmed)
        for [n] in scan_notices(spark, texts)
    ]
    assert actual == [
        ("MIT", "the authors", "example corp", True),
        ("MIT", "", "not", False),
        ("Apache-2.0", "2.0", "", False),
    ]


def test_detects_adjacent_distant_and_repeated_notices(spark):
    adjacent = "All rights reserved. Use the MIT License or the Apache License, Version 2.0. All rights reserved."
    texts = [
        f"{adjacent} {prose(1, 50_000)} CC BY-SA 4.0",
        "All rights reserved. " * 500,
    ]
    [notices, repeated] = scan_notices(spark, texts)
    expected = [
        "All-Rights-Reserved",
        "MIT",
        "Apache-2.0",
        "All-Rights-Reserved",
        "CC-BY-SA-4.0",
    ]
    assert [notice.license for notice in notices] == expected
    assert len(repeated) == 500


def test_ignores_incidental_mentions_of_licenses_and_rights(spark):
    texts = [
        "She lost her driving license in the general public library.",
        "All the rights of the copyright holder.",
    ]
    assert scan_notices(spark, texts) == [[], []]


def test_custom_templates_require_a_matching_cue(spark):
    custom_template = LicenseTemplate("House", "For the eyes of the reading club alone")
    [[notice]] = scan_notices(
        spark,
        [f"{prose(1)} {custom_template.text}."],
        LicenseScanner([custom_template], cues="reading club"),
    )
    assert notice.license == "House"
    with pytest.raises(ValueError, match="House"):
        LicenseScanner([custom_template])


def test_edge_case_rows_have_no_notices(spark):
    actual = by_id(LicenseScanner().scan(edge_case_documents(spark)))
    assert actual.notices.map(len).tolist() == [0] * len(corpus.EDGE_CASE_ROWS)
    assert LicenseScanner().scan(empty_documents(spark)).isEmpty()


def test_license_notices_job_matches_substring_search(spark, medium_tables):
    texts = (
        pd.read_parquet(f"{medium_tables}/documents.parquet").set_index("doc_id").text
    )
    expected = {
        (doc_id, template.license)
        for doc_id, text in texts.items()
        for template in TEMPLATES
        if template.text in text
    }
    actual = by_id(jobs.license_notices(spark, medium_tables))
    assert expected and set(actual.license.dropna().items()) == expected
    assert set(actual.index) == set(texts.index)
