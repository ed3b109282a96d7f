"""Test license matching against a brute-force comparison of every passage with every template."""

import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.llm.support import documents, edge_case_rows, generate_text, read_sample_rows
from tests.support import to_sorted_tuples
from tickerloom.llm import queries
from tickerloom.llm.license_templates import APACHE_HEADER, MIT, TEMPLATES
from tickerloom.llm.licenses import MIN_DICE, LicenseMatcher, scan_licenses

MATCHER = LicenseMatcher(TEMPLATES, MIN_DICE)
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def dice(text_a, text_b):
    bigrams_a = Counter(pairwise(text_a.split()))
    bigrams_b = Counter(pairwise(text_b.split()))
    return 2 * (bigrams_a & bigrams_b).total() / (bigrams_a.total() + bigrams_b.total())


def test_each_template_in_a_comment_matches_only_its_own_license():
    for license_id, template in TEMPLATES:
        comment = textwrap.indent(
            textwrap.fill(template.upper().replace("LICENSE", "LICENCE"), 50), " * "
        )
        matches = MATCHER(f"{generate_text(1, 50)}.\n{comment}\n{generate_text(2, 50)}")
        assert [(match.license, match.dice) for match in matches] == [(license_id, 1.0)]


def test_matches_edited_license_but_not_truncated_license_or_keywords():
    (match,) = MATCHER(
        MIT.replace("free of charge", "at no cost").replace("THE AUTHORS", "THE MAKERS")
    )
    assert match.license == "MIT" and 0.9 < match.dice < 1
    assert (
        MATCHER(MIT[:400])
        == MATCHER(
            "MIT sells no driving license. All rights matter. Seats are reserved."
        )
        == []
    )


def test_finds_notice_inside_longer_sentence():
    (match,) = MATCHER(
        "This project is licensed under the MIT License - see the LICENSE file for details."
    )
    assert match.license == "MIT"
    # The company and its URL are fictional.
    text = "Copyright 2020 Acme O\ufb03ce & Co (https://example.org), all rights reserved, as ever."
    assert [text[match.start : match.stop] for match in MATCHER(text)] == [
        "all rights reserved"
    ]
    for license_id, template in TEMPLATES:
        matches = MATCHER(
            f"{generate_text(1, 50)} {' '.join(template.split()).rstrip('.')} {generate_text(2, 50)}"
        )
        assert [(match.license, match.dice) for match in matches] == [(license_id, 1.0)]


def test_notice_prefix_alone_does_not_match():
    for name in [
        "the terms of our own contract",
        "a Creative Commons Attribution 3.0 Unported License",
        "CC BY 2.5",
    ]:
        assert MATCHER(f"This work is licensed under {name}.") == []


def test_verbatim_notice_span_excludes_previous_sentence():
    text = "So it is.\nReleased under the MIT License."
    assert [text[match.start : match.stop] for match in MATCHER(text)] == [
        "Released under the MIT License."
    ]


def test_header_containing_a_notice_matches_once():
    assert [match.shared_bigrams > 60 for match in MATCHER(APACHE_HEADER)] == [True]
    assert len(MATCHER("All rights reserved.\n" * 5000)) == 5000


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_keeps_every_passage_that_meets_the_threshold(threshold):
    outcomes = set()
    for rng in map(random.Random, range(500)):
        template = " ".join(rng.choices("abc", k=rng.randint(2, 9)))
        lines = [
            " ".join(rng.choices("abcd", k=rng.randint(1, 4)))
            for _ in range(rng.randint(1, 9))
        ]
        text = "\n".join(lines)
        words = text.split()
        best_score = max(
            dice(" ".join(words[start:stop]), template)
            for start, stop in combinations(range(len(words) + 1), 2)
        )
        matches = LicenseMatcher([("any", template)], threshold)(text)
        assert bool(matches) == (best_score >= threshold)
        assert all(
            match.dice == dice(text[match.start : match.stop], template)
            for match in matches
        )
        outcomes.add(bool(matches))
    assert outcomes == {True, False}


def test_finds_sample_corpus_notices_without_false_positives(spark, market_dir):
    licenses_by_doc = dict(
        to_sorted_tuples(
            queries.license_report(spark, market_dir), "doc_id", "licenses"
        )
    )
    assert {name for names in licenses_by_doc.values() for name in names} == set(
        NOTICES.values()
    )
    for doc_id, text in read_sample_rows(market_dir):
        assert {NOTICES[line] for line in text.splitlines() if line in NOTICES} <= set(
            licenses_by_doc[doc_id]
        )
        assert not licenses_by_doc[doc_id] or "icense" in text or "rights" in text


def test_edge_case_rows_and_empty_input(spark):
    actual = scan_licenses(
        documents(
            spark,
            [
                *edge_case_rows(),
                (99, f"{generate_text(1, 30_000)}. Released under the MIT licence"),
            ],
        )
    )
    assert to_sorted_tuples(actual, "license", "licenses") == [(None, [])] * len(
        edge_case_rows()
    ) + [("MIT", ["MIT"])]
    assert scan_licenses(documents(spark, [])).collect() == []
