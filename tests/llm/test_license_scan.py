"""Tests for the banded license scan against brute-force containment of every template in every text."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from batchgate.llm import queries
from batchgate.llm.license_scan import WINDOW, required_band_count, scan_licenses
from batchgate.llm.license_templates import LicenseTemplate, default_templates
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose


def get_shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_scan(rows) -> dict[tuple, float]:
    max_containment = {}
    shingled_templates = [
        (template, get_shingles(template.text)) for template in default_templates()
    ]
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        for (name, category, _, require_full_match), shingles in shingled_templates:
            if (containment := len(doc_shingles & shingles) / len(shingles)) >= (
                1 if require_full_match else 0.85
            ):
                max_containment[doc_id, name, category] = max(
                    containment, max_containment.get((doc_id, name, category), 0)
                )
    return max_containment


def as_dict(findings_df) -> dict[tuple, float]:
    rows = findings_df.collect()
    assert len({row[:3] for row in rows}) == len(rows)
    return {row[:3]: row.containment for row in rows}


def test_scan_matches_brute_force_across_positions_casing_and_edits(spark):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for template in default_templates():
        words = template.text.split()
        texts += [
            f"{prose(rng, rng.randrange(30))} {template.text} {prose(rng, 9)}"
            for _ in range(4)
        ]
        texts += [
            template.text,
            "\n * ".join(words).upper(),
            " ".join(words[1:]),
            " ".join(words[: len(words) // 2]),
        ]
    texts.append(
        f"{prose(rng, 200_000)} Licensed under CC BY-NC 4.0. All rights reserved"
    )
    rows = [*enumerate(texts), (20, texts[20]), (None, "All rights reserved.")]
    assert as_dict(
        scan_licenses(create_documents_df(spark, rows))
    ) == brute_force_license_scan(rows)


def test_each_template_matches_only_its_own_license():
    for template in default_templates():
        assert {
            name for _, name, _ in brute_force_license_scan([(0, template.text)])
        } == {template.license}


def test_file_headers_and_urls_match_one_license_and_version(spark):
    header = """/* This program is free software; you can redistribute it and/or modify it under the
 * terms of the GNU {}General Public License as published by the Free Software
 * Foundation; either version {} of the License, or (at your option) any later version. */"""
    notices = {
        "GPL-2.0": header.format("", 2),
        "GPL-3.0": header.format("", 3),
        "LGPL-2.0": header.format("Library ", 2),
        "LGPL-2.1": header.format("Lesser ", 2.1),
        "LGPL-3.0": header.format("Lesser ", 3),
        "AGPL-3.0": header.format("Affero ", 3),
        "CC-BY-NC-4.0": '<a rel="license" href="https://creativecommons.org/licenses/by-nc/4.0/">',
        "CC-BY-SA-3.0": "Text is available under CC BY-SA 3.0 unless otherwise noted.",
        "CC-BY-NC-ND-2.5": "a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License",
    }
    findings_df = scan_licenses(
        create_documents_df(
            spark, [*enumerate(notices.values()), (99, header.format("", 7))]
        )
    )
    assert sorted(key[:2] for key in as_dict(findings_df)) == list(enumerate(notices))


def test_supports_custom_templates_and_wider_bands(spark):
    templates = [
        LicenseTemplate("House", "restricted", "for use in this house only"),
        LicenseTemplate("Short", "x", "de fi"),
    ]
    documents_df = create_documents_df(
        spark,
        [
            (1, "ba de fi go, for use in this house only! ku me no pe"),
            (2, "this house"),
        ],
    )
    findings_df = scan_licenses(
        documents_df, [*templates, LicenseTemplate("Null", "x", None)], rows_per_band=2
    )
    assert as_dict(findings_df) == {(1, "House", "restricted"): 1.0}
    assert (
        scan_licenses(documents_df, []).isEmpty()
        and scan_licenses(create_documents_df(spark, [])).isEmpty()
    )


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_band_count_meets_target_miss_probability(rows_per_band):
    assert (1 - WINDOW**-rows_per_band) ** required_band_count(
        1e-4, rows_per_band
    ) <= 1e-4


def test_query_finds_all_notices_without_python_udfs_or_cartesian_joins(
    spark, medium_export
):
    table = pq.read_table(f"{medium_export}/documents.parquet").to_pydict()
    findings_df = queries.license_findings(spark, medium_export)
    assert (
        as_dict(findings_df)
        == brute_force_license_scan(zip(table["doc_id"], table["text"]))
        != {}
    )
    assert not re.search(
        "Python|MapInArrow|Cartesian",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )
