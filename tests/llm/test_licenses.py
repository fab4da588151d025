import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cladewise.errors import InputError
from cladewise.llm import licenses, queries
from cladewise.llm.license_templates import TEMPLATES
from cladewise.llm.licenses import read_templates, scan_licenses
from cladewise.llm.patience import align, longest_increasing_subsequence
from tests.comparison import get_executed_plan, rows_of
from tests.files import write_files
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text


def scan(spark, texts: list[str]) -> list[list]:
    result_df = scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    assert "Exchange" not in get_executed_plan(result_df)
    return [matches for _, matches in sorted(result_df.collect())]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(positions):
    subsequence = [
        position
        for _, position in longest_increasing_subsequence(list(enumerate(positions)))
    ]
    longer = itertools.combinations(positions, len(subsequence) + 1)
    assert subsequence == sorted(subsequence) and not any(
        list(candidate) == sorted(candidate) for candidate in longer
    )


@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_alignment_pairs_equal_words_in_increasing_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in itertools.pairwise(pairs))
    assert align(text, text) == [(n, n) for n in range(len(text))]


def reference_alignment_size(text: list[str], template: list[str]) -> int:
    """Count the words aligned by matching anchors and recursing into the gaps between them."""
    anchors = [
        (position, template.index(word))
        for position, word in enumerate(text)
        if text.count(word) == template.count(word) == 1
    ]
    chains = [[]]
    for anchor in anchors:
        prefixes = (
            chain for chain in reversed(chains) if not chain or chain[-1][1] < anchor[1]
        )
        chains.append([*max(prefixes, key=len), anchor])
    chain = max(reversed(chains), key=len)
    if not chain and text and template:
        endpoints = [(0, 0), (len(text) - 1, len(template) - 1)]
        chain = [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
    gaps = itertools.pairwise(
        [(-1, -1), *chain, (len(text), len(template))] if chain else []
    )
    gap_counts = (
        reference_alignment_size(text[i + 1 : k], template[j + 1 : m])
        for (i, j), (k, m) in gaps
    )
    return len(chain) + sum(gap_counts)


def test_coverage_matches_recursive_reference_alignment(spark):
    rng = random.Random(0)
    template = re.findall("[a-z]+", TEMPLATES[0].text.lower())
    texts = []
    for n_edits in range(25):
        # Synthetic edits to the license text.
        words = template.copy()
        for i in rng.sample(range(75, 135), n_edits):
            words[i : i + 1] = rng.choices(
                ["the", "of", "or", "foo"], k=rng.randint(0, 2)
            )
        texts.append(words)
    result_df = scan_licenses(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))), TEMPLATES[:1]
    )
    assert [matches[0].coverage for _, matches in sorted(result_df.collect())] == [
        reference_alignment_size(words, template) / len(template) for words in texts
    ]


def test_added_conditions_mark_license_as_modified(spark):
    # Synthetic license conditions.
    mit = TEMPLATES[0].text
    restriction = "The Software may not be used for any commercial purpose."
    with_insertions = [
        mit.replace("conditions:", f"conditions: {clause}")
        for clause in (restriction, random_text(1, 6))
    ]
    actual = scan(spark, [f"{mit} {restriction}", *with_insertions, mit])
    assert [
        [(match.license, match.n_unaligned, match.modified) for match in row]
        for row in actual
    ] == [
        [("MIT", 0, True), ("LicenseRef-Non-Commercial", 0, False)],
        [("MIT", 10, True), ("LicenseRef-Non-Commercial", 0, False)],
        [("MIT", 6, True)],
        [("MIT", 0, False)],
    ]


def test_repeated_words_become_anchors_within_gaps():
    text = "x the y cat z the w dog the".split()
    template = "the cat the dog".split()
    assert align(text, template) == [(1, 0), (3, 1), (5, 2), (7, 3)]


def test_each_template_matches_only_its_own_license(spark):
    actual = scan(
        spark,
        [
            f"{random_text(1, 50)}\n{template.text}\n{random_text(2, 50)}"
            for template in TEMPLATES
        ],
    )
    assert [[match[:2] for match in matches] for matches in actual] == [
        [(template.license, 1.0)] if template.license else [] for template in TEMPLATES
    ]


def test_matches_edited_and_repeated_text_but_not_scattered_words(spark):
    # Synthetic edits to the license text.
    edited = (
        TEMPLATES[0]
        .text.replace("Software", "Work")
        .replace("\n", "\n * (sic) ")
        .upper()
    )
    notice = "Éh! Released under the MIT licence, or under the GPLv3."
    scattered = f" {random_text(1, 20)} ".join(
        "under the MIT License all rights reserved".split()
    )
    texts = [
        edited,
        notice,
        "All rights reserved. " * 500,
        scattered,
        "Der Hund mit the ball",
    ]
    actual = scan(spark, texts)
    assert [match.license for match in actual[0]] == ["MIT"] and 0.9 < actual[0][
        0
    ].coverage < 1
    assert [
        (match.license, notice[match.start : match.end]) for match in actual[1]
    ] == [
        ("GPL-3.0", "under the GPLv3"),
        ("MIT", "under the MIT licence"),
    ]
    assert list(map(len, actual[2:])) == [500, 0, 0]


def test_detects_spdx_tags_and_license_names(spark):
    expected = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: (Apache-2.0 OR MIT) AND ISC": [
            "Apache-2.0",
            "ISC",
            "MIT",
        ],
        "SPDX-License-Identifier: Zlib OR MIT": ["MIT", "Zlib"],
        "SPDX-License-Identifier: MIT AND SSPL-1.0 */": ["MIT", "SSPL-1.0"],
        "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License": [
            "BSD-3-Clause-No-Nuclear-License"
        ],
        "SPDX-License-Identifier: BUSL-1.1.": ["BUSL-1.1"],
        "CC BY-NC 2.5": ["CC-BY-NC-2.5"],
        "https://creativecommons.org/licenses/by-nc/4.0/": ["CC-BY-NC-4.0"],
        "MIT License": ["MIT"],
        "Licensed under Apache 2.0": ["Apache-2.0"],
        "LGPLv2.1": ["LGPL-2.1"],
        "It runs under Apache 2.0 and Apache Spark 2.0": [],
        "Nur mit einer License": [],
    }
    actual = scan(spark, list(expected))
    assert [[match.license for match in matches] for matches in actual] == list(
        expected.values()
    )


def test_lgpl_and_license_titles_are_not_confused_with_similar_text(spark):
    expected = {
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Library General Public License as published by the Free Software Foundation;
        either version 2 of the License""": [
            "LGPL-2.0"
        ],
        """To do this, you must alter all the notices that refer to this License, so that they refer
        to the ordinary GNU General Public License, version 2, instead of to this License.""": [],
        "not bound by section 3 of the GNU GPL.\n\n2. Conveying Modified Versions.": [],
        "GNU Free Documentation License\nVersion 1.3, 3 November 2008": ["GFDL-1.3"],
        "Eclipse Public License - v. 2.0": ["EPL-2.0"],
        "MOZILLA PUBLIC LICENSE Version 1.1": ["MPL-1.1"],
        "They took some artistic license. 2 years later it showed.": [],
    }
    actual = scan(spark, list(expected))
    assert [[match.license for match in matches] for matches in actual] == list(
        expected.values()
    )


def test_full_license_match_includes_disclaimer(spark):
    terms = """Permission to use, copy, modify, and/or distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies"""
    full_text = f"""{terms}. The software is provided "as is" and the author disclaims all warranties
    with regard to this software including all implied warranties of merchantability and fitness. In
    no event shall the author be liable for any special, direct, indirect, or consequential damages
    or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
    contract, negligence or other tortious action, arising out of or in connection with the use or
    performance of this software"""
    actual = scan(
        spark, [f"{text}. {random_text(1, 50)}" for text in (full_text, terms)]
    )
    assert actual == [
        [("ISC", 1.0, 0, len(text), 0, False)] for text in (full_text, terms)
    ]


def test_edit_inside_long_license_is_flagged_as_modified(spark, tmp_path):
    # Two versions of a synthetic license that differ in one clause.
    clauses = [random_text(n, 40) for n in range(30)]
    v1_text = "\n".join(clauses)
    v2_text = "\n".join([*clauses[:9], random_text(50, 40), *clauses[10:]])
    template_dir = write_files(
        tmp_path, {"Long-1.0.txt": v1_text, "Long-2.0": v2_text, "blank.txt": "- -"}
    )
    with_insertion = v1_text.replace(clauses[20], f"{clauses[20]} {random_text(60, 8)}")
    with_deletions = [
        v1_text.replace(clause, "") for clause in clauses[:9] + clauses[10:]
    ]
    texts = [
        f"{random_text(70, 50)} {v1_text.upper()}",
        v2_text,
        random_text(80, 2000),
        None,
        with_insertion,
        *with_deletions,
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    actual = sorted(
        scan_licenses(
            docs, [*TEMPLATES, *read_templates(spark, template_dir)]
        ).collect()
    )
    assert [
        [(match.license, match.modified) for match in matches] for _, matches in actual
    ] == [
        [("Long-1.0", False)],
        [("Long-2.0", False)],
        [],
        [],
        *[[("Long-1.0", True)]] * 30,
    ]


def test_rejects_templates_exceeding_size_limit(spark, tmp_path, monkeypatch):
    assert read_templates(spark, str(tmp_path)) == []
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_BYTES", 10)
    with pytest.raises(InputError, match="too much"):
        read_templates(
            spark, write_files(tmp_path, {"Long-1.0.txt": random_text(1, 40)})
        )


def test_edge_case_rows_have_no_matches(spark):
    result_df = scan_licenses(make_documents_df(spark, edge_case_rows()))
    assert rows_of(result_df, "matches") == [([],)] * len(edge_case_rows())
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_query_detects_license_notices_in_corpus(spark, corpus):
    notices = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    expected = [
        (
            doc["doc_id"],
            " ".join(name for name in notices if notices[name] in doc["text"].lower()),
        )
        for doc in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    ]
    result_df = queries.license_findings(spark, corpus)
    assert rows_of(result_df, "doc_id", "licenses") == sorted(expected)
