"""The license statements here are synthetic test data and do not apply to this repository."""

import random
import re

from tallyward.llm.licenses import (
    CONFIDENCE,
    LicenseRule,
    scan_licenses,
    load_default_rules,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, documents, tokenise_normalised

LICENSE_STATEMENTS = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 3": ["gpl", "lgpl-3.0"],
    "GNU General Public License v2": ["gpl", "gpl-2.0"],
    "GPLv3 or LGPL-2.1": ["gpl-3.0", "lgpl-2.1"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See https://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Wir fahren mit dem Zug.": [],
    "This text is not in the public domain.": [],
    "© 2019. ALL\nRIGHTS  RESERVED. Tous droits réservés": ["copyright", "reserved"],
    "acc by, cc byé, general public licenses": [],
}


def reference_detections(text, rules):
    """Apply every rule to the full text without prefiltering, and resolve overlaps by pairwise comparison."""
    normalised = " " + "".join(f"{word} " for word in tokenise_normalised(text))
    candidates = [
        (
            normalised.count(" ", 1, match.start()),
            normalised.count(" ", 1, match.end()),
            list(CONFIDENCE).index(rule.kind),
            n,
        )
        for n, rule in enumerate(rules)
        for match in re.finditer(f"(?<= )(?:{rule.pattern}) ", normalised)
    ]

    def suppresses(other, candidate):
        if other[2] != candidate[2]:
            return (
                other[2] > candidate[2]
                and other[0] < candidate[1]
                and candidate[0] < other[1]
            )
        return (
            other[3] < candidate[3]
            if other[:2] == candidate[:2]
            else other[0] <= candidate[0] and candidate[1] <= other[1]
        )

    detections = [
        candidate
        for candidate in candidates
        if rules[candidate[3]].kind == "base"
        or not any(suppresses(other, candidate) for other in candidates)
    ]
    return sorted(
        (start, end, rules[n].label, rules[n].kind)
        for start, end, _, n in detections
        if rules[n].label
    )


def assert_matches_reference(spark, rows, rules):
    scanned = scan_licenses(documents(spark, rows), rules).select(
        "doc_id", "n_words", "detections"
    )
    expected = [
        (doc_id, len(tokenise_normalised(text)), reference_detections(text, rules))
        for doc_id, text in rows
    ]
    assert_same_rows(scanned.collect(), expected)


def test_most_specific_license_takes_precedence(spark):
    scanned = (
        scan_licenses(documents(spark, list(enumerate(LICENSE_STATEMENTS))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in scanned] == list(LICENSE_STATEMENTS.values())
    assert all(
        (0 < row.score <= 1) if row.labels else row.score == 0 for row in scanned
    )


def test_prefilter_has_no_false_negatives_for_default_rules(spark):
    rules = load_default_rules()
    phrases = [re.sub(r"\(\?:[^()]*\)\?", "", rule.pattern) for rule in rules]
    literals = [phrase for phrase in phrases if re.fullmatch(r"[\w ]+", phrase)]
    assert len(rules) > 200 and len(literals) > 80
    assert_matches_reference(
        spark,
        [
            *enumerate([*literals, *LICENSE_STATEMENTS, " ".join(literals)]),
            *make_edge_case_rows(),
        ],
        rules,
    )


def test_overlap_resolution_matches_pairwise_reference(spark):
    rng = random.Random(1)
    patterns = [
        " ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(24)
    ] * 2
    rules = [
        LicenseRule(rng.choice(list(CONFIDENCE)), f"r{n}", [pattern[0]], pattern)
        for n, pattern in enumerate(patterns)
    ]
    assert_matches_reference(
        spark, [(n, " ".join(rng.choices("abcd", k=40))) for n in range(40)], rules
    )


def test_document_with_many_matches(spark):
    [row] = scan_licenses(documents(spark, [(1, "CC-BY-SA " * 30_000)])).collect()
    assert len(row.detections) == 60_000 and row.detections[-1] == (
        89_997,
        90_000,
        "cc-by-sa",
        "name",
    )


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
