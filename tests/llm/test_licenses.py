import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, collect_sorted_by_id, prose
from tillgrid.llm.alignment import longest_increasing_subsequence, patience_align
from tillgrid.llm.license_texts import TEMPLATES, LicenseTemplate
from tillgrid.llm.licenses import LicenseScanner, scan_licenses
from tillgrid.llm.queries import license_scan

SCANNER = LicenseScanner(TEMPLATES, 0.8)
MIT = TEMPLATES[0].text


def rises(pairs) -> bool:
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert rises(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(rises, combinations(pairs, len(subsequence) + 1)))


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=15), st.text("abcdef", max_size=15))
def test_alignment_is_a_common_subsequence(text, template):
    pairs = patience_align(text, template)
    assert rises(pairs) and all(text[a] == template[b] for a, b in pairs)
    assert len(patience_align(text, text)) == len(text)


def test_alignment_anchors_on_tokens_unique_within_a_gap():
    assert patience_align("?a?X?a?", "aXa") == [(1, 0), (3, 1), (5, 2)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_is_distinguished_from_similar_licenses(template):
    text = f"{prose(1, 80)}\n{template.text.upper()}\n{prose(2, 80)}"
    name, terms, coverage, matches = SCANNER(text)
    assert (name, terms, coverage, len(matches)) == (
        template.license,
        template.terms,
        1.0,
        1,
    )
    assert text[matches[0][3] : matches[0][4]] == template.text.upper().rstrip("./")


def test_edits_lower_coverage_and_truncated_or_reordered_text_does_not_match():
    words = MIT.split()
    edited = " * ".join(words[:30] + ["made", "up"] * 4 + words[45:])
    assert SCANNER(edited)[0] == "MIT" and 0.88 < SCANNER(edited)[2] < 0.93
    assert SCANNER(" ".join(words[:90]))[0] is None
    assert SCANNER(" ".join(sorted(words)))[0] is None


@pytest.mark.parametrize("inserted", [60, 80, 200, 20_000])
def test_text_inserted_between_paragraphs_does_not_lower_coverage(inserted):
    paragraphs = re.split(r"(?<=[:.])\n", MIT)
    interleaved = f"\n{prose(0, inserted)}. All rights reserved.\n".join(paragraphs)
    text = f"Get a copy of this software. {prose(1, 99)} {interleaved} {prose(2, 99)} {interleaved} {MIT}"
    name, _, coverage, matches = SCANNER(text)
    assert (len(paragraphs), name, coverage, len(matches)) == (3, "MIT", 1.0, 7)
    mit_matches = [
        (cov, f"{text[start:end]}.")
        for license_id, _, cov, start, end in matches
        if license_id == "MIT"
    ]
    assert mit_matches == [(1.0, interleaved), (1.0, interleaved), (1.0, MIT)]


def longest_common_subsequence(text: list[str], template: list[str]) -> int:
    lengths = [0] * (len(template) + 1)
    for word in text:
        previous = list(lengths)
        for i, template_word in enumerate(template):
            lengths[i + 1] = (
                previous[i] + 1
                if word == template_word
                else max(previous[i + 1], lengths[i])
            )
    return lengths[-1]


@pytest.mark.parametrize("name", ["MIT", "ISC", "BSD-2-Clause", "Apache-2.0"])
def test_coverage_of_edited_license_is_close_to_optimal_alignment(name):
    template = re.findall(
        r"\w+",
        next(
            template.text for template in TEMPLATES if template.license == name
        ).lower(),
    )
    for seed in range(40):
        rng, edited = random.Random(seed), list(template)
        for edit_index in range(rng.randint(1, 5)):
            start = rng.randrange(40, len(edited))
            edited[start : start + rng.randint(0, 3)] = prose(
                edit_index, rng.choice([0, 1, 5, 150])
            ).split()
        detected, _, coverage, _ = SCANNER(
            " ".join([prose(1, 50), *edited, prose(2, 50)])
        )
        optimal_coverage = longest_common_subsequence(edited, template) / len(template)
        assert (
            detected == name and optimal_coverage - 0.03 <= coverage <= optimal_coverage
        )


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        (
            "Licensed under Creative Commons Attribution Non-Commercial 4.0",
            "CC-BY-NC-4.0",
        ),
        ("Licensed under Creative Commons Attribution-NoDerivs 4.0", "CC-BY-ND-4.0"),
        ("Licensed under Creative Commons Attribution Pas d'Utilisation 4.0", None),
        (
            "This work is licensed under a Creative Commons Attribution 4.0 International License.",
            "CC-BY-4.0",
        ),
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        (
            "Licensed under the GNU Library General Public License, version 2",
            "LGPL-2.0",
        ),
        ("Licensed under the GNU General Public License, v. 3", "GPL-3.0"),
    ],
)
def test_extra_word_between_keywords_changes_detected_license(notice, expected):
    assert SCANNER(notice)[0] == expected


def test_notice_match_requires_keywords():
    assert SCANNER("Released under the MIT License.")[0] == "MIT"
    assert (
        SCANNER(
            "MIT staff write much. That tool there is licensed under the Zlib License."
        )[0]
        is None
    )


def test_lists_all_matches_for_repeated_and_multiple_licenses():
    name, _, _, matches = SCANNER(
        f"All rights reserved. {MIT} {MIT} All rights reserved."
    )
    assert name == "MIT"
    assert [match[0] for match in matches] == [
        "All-Rights-Reserved",
        "MIT",
        "MIT",
        "All-Rights-Reserved",
    ]
    assert SCANNER("All rights reserved. " * 50)[0] == "All-Rights-Reserved"


def test_ties_are_broken_by_template_order():
    templates = [
        LicenseTemplate(name, "own", "free to use") for name in ("first", "second")
    ]
    assert LicenseScanner(templates, 1)("It is free to use.")[0] == "first"


def test_scan_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC 4.0.",
        f"{prose(1, 300_000)} {MIT}",
    ]
    result = collect_sorted_by_id(scan_licenses(create_documents_df(spark, texts)))
    assert [row.license for row in result] == [
        None,
        None,
        "CC-BY-NC-4.0",
        "CC-BY-NC-4.0",
        "MIT",
    ]
    assert (result[0].coverage, result[0].matches, result[0].score) == (
        0.0,
        [],
        "extra",
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_query_finds_exactly_the_documents_with_a_notice(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    expected_df = docs.filter(
        docs.text.rlike(
            "(Licensed|licensed|Released) under (the|CC)|All rights reserved"
        )
    )
    actual_df = license_scan(spark, medium_tables).filter("license is not null")
    assert (
        {row.doc_id for row in actual_df.collect()}
        == {row.doc_id for row in expected_df.collect()}
        != set()
    )
