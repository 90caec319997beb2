import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from macrolake.llm import queries
from macrolake.llm.license_rules import RULES, Rule
from macrolake.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    reference_tokenize,
    write_corpus,
)

LICENSE_CASES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "A Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
    "Under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero GPL v3 or later": ["agpl-3"],
    "Either the Apache License (v2.0) or the 3-clause BSD license.": [
        "apache-2",
        "bsd-3-clause",
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Ich fahre mit dem Rad; the apache flew; submit license forms": [],
}


def brute_force_licenses(text, rules):
    """Apply every rule without keyword prefiltering and check suppression between all detections."""
    normalized_text = " ".join(reference_tokenize(text))
    detections = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(
            f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized_text
        ):
            first_word, last_word = (
                normalized_text.count(" ", 0, offset) for offset in match.span()
            )
            detections.append(
                (first_word, last_word, rule_index, rule.label, rule.priority)
            )

    def suppresses(a, b):
        if a[4] != b[4]:
            return a[4] > b[4] and a[0] <= b[1] and b[0] <= a[1]
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    return sorted(
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def test_assigns_most_specific_license_label(spark):
    texts = dict(enumerate(LICENSE_CASES)) | EDGE_CASE_TEXTS
    results = index_by_doc_id(scan_licenses(create_documents_df(spark, texts)))
    for doc_id, text in texts.items():
        assert results[doc_id].labels == LICENSE_CASES.get(text, [])
        assert results[doc_id].detections == brute_force_licenses(text, RULES)
        assert results[doc_id].n_words == len(reference_tokenize(text))
    assert [results[n].score for n in (0, 2, 8, 9, -5)] == [1, 0.8, 0.3, 0, 0]


def test_sweep_line_suppression_matches_brute_force(spark):
    rng = random.Random(8)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(14)]
    rules = [
        Rule("".join(phrase), rng.randint(1, 3), phrase[0], " ".join(phrase))
        for phrase in phrases
    ]
    texts = {
        doc_id: " ".join(rng.choices("abcd", k=doc_id)) for doc_id in range(60, 0, -1)
    }
    results = index_by_doc_id(scan_licenses(create_documents_df(spark, texts), rules))
    assert all(
        results[n].detections == brute_force_licenses(text, rules)
        for n, text in texts.items()
    )


@pytest.mark.parametrize("first", range(0, len(RULES), 50))
@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=st.data())
def test_every_rule_match_contains_its_keyword(first, data):
    for rule in RULES[first : first + 50]:
        match = data.draw(
            st.from_regex(rule.pattern.replace("[^ ]", "x"), fullmatch=True)
        )
        assert rule.keyword in reference_tokenize(match) == match.split(" ")


def test_license_findings_counts_base_phrases_even_when_suppressed(spark, tmp_path):
    rows = [
        (1, "CC BY-NC-ND, or under the MIT License; cc by nc cc by nc"),
        (2, "Apache License, Version 2.0, not apache license version 20"),
        (3, "thunder the mit license"),
        (4, None),
        (5, "cc by nc " * 20_000),
    ]
    results = index_by_doc_id(
        queries.license_findings(spark, write_corpus(tmp_path, documents=rows))
    )
    assert results == {
        1: (1, 15, 4, 0, 12, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-nd,mit", 0.8),
        2: (2, 10, 1, 0, 0, "apache-2", "apache,apache-2", 0.8),
        3: (3, 4, 0, None, None, "", "mit", 0.6),
        4: (4, 0, 0, None, None, "", "", 0),
        5: (5, 60_000, 20_000, 0, 59_997, "cc-by-nc", "cc-by-nc", 0.8),
    }
