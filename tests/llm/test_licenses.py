"""Tests for license detection and classification, using synthetic notices injected into text."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest

from pricewright.llm import queries
from pricewright.llm.license_templates import (
    GRANTS,
    ALL_RIGHTS_RESERVED,
    standard_templates,
)
from pricewright.llm.licenses import TemplateMatcher, scan_licenses
from pricewright.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows


class BruteForceLicenseMatcher(TemplateMatcher):
    def winners(self, block):
        return [(template_index, 0) for template_index in range(len(self.licenses))]


@pytest.fixture(scope="module")
def matcher():
    return TemplateMatcher(standard_templates(), 0.75)


def detect_license_ids(matcher, text):
    return [notice["license"] for notice in matcher.notices(text)]


def test_detects_every_template_alone_and_in_prose(matcher):
    for i, (license_id, template_text) in enumerate(standard_templates()):
        assert detect_license_ids(matcher, template_text) == [license_id]
        assert detect_license_ids(
            matcher, f"{generate_prose(i)} {template_text.upper()} {generate_prose(-i)}"
        ) == [license_id]


def test_detects_every_template_in_incompressible_noise(matcher):
    rng = random.Random(5)
    for license_id, template_text in standard_templates():
        noise = " ".join("".join(rng.choices(ascii_lowercase, k=20)) for _ in range(60))
        assert detect_license_ids(
            matcher, f"{noise} {template_text} {noise[::-1]}"
        ) == [license_id]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Distributed under the MIT licence", ["MIT"]),
        ("Yes or no? No.\nReleased under the MIT License.", ["MIT"]),
        (
            " * " + GRANTS["BSD-3-Clause"].replace(" Redist", "\n * 1. Redist"),
            ["BSD-3-Clause"],
        ),
        (
            "All rights reserved. Licensed under CC BY 4.0",
            [ALL_RIGHTS_RESERVED, "CC-BY-4.0"],
        ),
        ("This project is distributed under the terms of the MIT license.", ["MIT"]),
        ("Licensed under CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
        (
            "Available under the Creative Commons Attribution 3.0 Unported License.",
            ["CC-BY-3.0"],
        ),
        ("Photo released under CC BY 4.0", ["CC-BY-4.0"]),
        (
            "Released under GPLv3, with parts under the LGPLv2.1.",
            ["GPL-3.0", "LGPL-2.1"],
        ),
        ("Name: tool\nLicense: MIT\nRequires: nothing", ["MIT"]),
        ('{"name": "tool", "license": "BSD-3-Clause"}', ["BSD-3-Clause"]),
        ("Released under the MIT License: see the file beside this one.", ["MIT"]),
        ("They renewed the license. MIT students cheered.", []),
        ("The photo was not released under CC BY 4.0", []),
        ("Sent by mail, cc: the editors, by 4 o'clock.", []),
        ("This work is not distributed under the terms of the MIT License.", []),
        ("This work is not licensed under the MIT License.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Licensed under the Acme License.", []),
        ("Some rights reserved.", []),
        ("She reserved a table and renewed her license.", []),
    ],
)
def test_detects_variants_and_rejects_near_misses(matcher, text, expected):
    assert detect_license_ids(matcher, text) == expected


def test_notice_reports_offsets_and_word_differences(matcher):
    notice_text = (
        GRANTS["MIT"].replace("free of charge, ", "").replace("any", "any kind")
    )
    (notice,) = matcher.notices(f"Préface. {notice_text}. The end.")
    assert (notice["start"], notice["end"]) == (9, 9 + len(notice_text))
    assert (notice["missing"], notice["added"]) == (["free", "of", "charge"], ["kind"])
    assert notice["similarity"] == pytest.approx(1 - 4 / 29)
    assert notice["saved_bytes"] > 50


def test_compression_prefilter_matches_brute_force_alignment(matcher):
    rng = random.Random(4)
    brute_force_matcher = BruteForceLicenseMatcher(standard_templates(), 0.75)
    for i, (_, template_text) in enumerate(standard_templates() * 3):
        words = template_text.split()
        words[rng.randrange(len(words))] = rng.choice(["", "hereby", "said"])
        text = (
            f"{generate_prose(i, i % 5)} {' '.join(words)} {generate_prose(-i, i % 3)}"
        )
        assert detect_license_ids(matcher, text) == detect_license_ids(
            brute_force_matcher, text
        ), text


def test_handles_edge_case_rows_and_long_texts_without_shuffle(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, GRANTS["ISC"]),
        (1, f"{generate_prose(0, 5_000)} {GRANTS['MIT']}"),
    ]
    rows += [(2, "All rights reserved. " * 1_500)] * 2 + [
        (3, "Shared under CC BY-SA 4.0")
    ]
    result = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert "Exchange" not in get_executed_plan(result)
    result = result.collect()
    assert len(result) == len(rows)
    assert Counter(
        (row.doc_id, notice.license) for row in result for notice in row.notices
    ) == {
        (None, "ISC"): 1,
        (1, "MIT"): 1,
        (2, ALL_RIGHTS_RESERVED): 3_000,
        (3, "CC-BY-SA-4.0"): 1,
    }


def test_handles_custom_templates_and_empty_input(spark):
    docs = documents(spark, [(1, "Use only with written permission of the guild.")])
    result = scan_licenses(
        docs, [("Guild", "only with the written permission of the guild")]
    )
    assert collect_sorted_rows(result, "notices.license", "notices.missing") == [
        (["Guild"], [["the"]])
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="one of the words"):
        scan_licenses(docs, [("Guild", "ask the guild")])


def test_license_scan_query_detects_notices_in_sample_data(spark, sample_dir):
    license_by_phrase = {
        "the MIT License": "MIT",
        "the Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
    }
    expected = {
        (doc_id, license_id)
        for doc_id, text in collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
        for license_id in [
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in text
        ]
        or [None]
    }
    assert (
        set(
            collect_sorted_rows(
                queries.license_scan(spark, sample_dir), "doc_id", "license"
            )
        )
        == expected
    )
