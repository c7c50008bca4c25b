"""Test license detection on synthetic repositories and cosine similarity against plain Python."""

import math
import textwrap
from collections import Counter

import pytest

from tests.llm.corpus import make_df, prose, with_conflicting_columns
from tillsight.llm.licenses import match_templates, load_common_templates, scan_licenses

LONG_LICENCES = (
    "Apache-2.0 Artistic-1.0-Perl CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 "
    "LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0"
).split()


@pytest.fixture(scope="module")
def full_texts(spark):
    """Map each license to its longest template."""
    return dict(
        sorted(load_common_templates(spark).collect(), key=lambda row: len(row.text))
    )


def run_license_scan(spark, files):
    rows = [(None, *file) for file in files]
    schema = "doc_id long, repo string, path string, text string"
    return scan_licenses(
        with_conflicting_columns(make_df(spark, rows, schema))
    ).collect()


def test_cosine_similarity_matches_reference(spark):
    templates = [
        ("A", "use it freely use it well"),
        ("A", "take it"),
        ("B", "never use it"),
    ]
    notices = list(
        enumerate(["use it freely", "never never use it today", "it", "unrelated"])
    )

    def count_terms(text):
        tokens = text.split()
        return Counter(tokens + [" ".join(pair) for pair in zip(tokens, tokens[1:])])

    def tfidf(text):
        def idf(term):
            matching_licenses = {
                name for name, template in templates if term in count_terms(template)
            }
            return math.log(3 / (1 + len(matching_licenses))) + 1

        weights = {
            term: (1 + math.log(count)) * idf(term)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine(left, right):
        return sum(
            weight * tfidf(right).get(term, 0) for term, weight in tfidf(left).items()
        )

    matches = match_templates(
        make_df(spark, notices, "notice int, text string"),
        make_df(spark, [*templates, ("C", None)], "license string, text string"),
    ).collect()
    assert sorted(row.notice for row in matches) == [0, 1, 2]
    for row in matches:
        best_score, name = max(
            (cosine(notices[row.notice][1], text), name) for name, text in templates
        )
        assert (row.license, row.similarity) == (name, pytest.approx(best_score))


def test_detects_every_license_from_header_comment_and_spdx_tag(spark, full_texts):
    def make_source_with_header(text):
        copyright_line = "Copyright (c) 2021 Made-Up Widgets Ltd. All rights reserved."
        lines = [copyright_line, "", *textwrap.wrap(text, 72)]
        return "".join(f" * {line}\r\n" for line in lines) + prose(1).replace(
            ". ", "\n"
        )

    headers = [
        (name, "header.c", make_source_with_header(text))
        for name, text in full_texts.items()
    ]
    tags = [
        (name, "tag.c", f"// SPDX-License-Identifier: {name}\ncode")
        for name in full_texts
    ]
    for row in run_license_scan(spark, headers + tags):
        assert (row.path, row.license, row.origin) == (row.path, row.repo, "header")


def test_inherits_nearest_ancestor_license_and_handles_edge_cases(spark, full_texts):
    text_with_trailing_notice = f"{prose(2, 50_000)}\nReleased under the MIT License."
    cases = [
        ("r", "LICENSE", full_texts["MIT"], "MIT", "LICENSE"),
        ("r", "a.py", None, "MIT", "LICENSE"),
        ("r", "a.py", None, "MIT", "LICENSE"),
        ("r", "license.py", "", "MIT", "LICENSE"),
        ("r", "lib/COPYING.txt", full_texts["GPL-2.0"], "GPL-2.0", "lib/COPYING.txt"),
        ("r", "./lib//x/y/z.c", "software", "GPL-2.0", "lib/COPYING.txt"),
        ("r", "library/b.c", "software " + "1." * 50_000, "MIT", "LICENSE"),
        ("r", "lib/own.c", text_with_trailing_notice, "MIT", "lib/own.c"),
        ("r", "lib/odd/licence", "Ask first.", "NOASSERTION", "lib/odd/licence"),
        ("r", "lib/odd/c.c", "code", "NOASSERTION", "lib/odd/licence"),
        ("r", None, "code", None, None),
        ("s", "lib/a.py", "code", None, None),
        (None, "LICENSE-MIT", full_texts["MIT"], "MIT", "LICENSE-MIT"),
        (None, "LICENSE-ISC", full_texts["ISC"], "ISC", "LICENSE-ISC"),
        (None, "tie.rs", "code", "ISC", "LICENSE-ISC"),
    ]
    actual = run_license_scan(spark, [case[:3] for case in cases])
    expected = Counter(
        (repo, path, name, evidence) for repo, path, _, name, evidence in cases
    )
    assert (
        Counter((row.repo, row.path, row.license, row.evidence_path) for row in actual)
        == expected
    )
    origins = {row.path: row.origin for row in actual}
    assert [origins[path] for path in ("LICENSE", "lib/own.c", "a.py", None)] == [
        "license_file",
        "header",
        "inherited",
        "none",
    ]


def test_empty_input(spark):
    assert run_license_scan(spark, []) == []


def test_detects_long_licenses_by_title(spark):
    # The license body is synthetic; the titles and the last notice are real.
    body = (
        "\n\n"
        + "Whoever is licensed may pass on this work with these very terms.\n" * 300
    )
    texts = {
        "GPL-2.0": f"\n  GNU GENERAL PUBLIC LICENSE\n    Version 2, June 1991{body}",
        "GPL-3.0": f"### GNU GENERAL PUBLIC LICENSE\r\n\r\nVersion 3, 29 June 2007{body}",
        "LGPL-3.0": f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007{body}",
        "MPL-1.1": f"MOZILLA PUBLIC LICENSE\nVersion 1.1{body}",
        "NOASSERTION": f"HOUSE LICENSE\nVersion 3{body}",
        "MPL-2.0": "Copyright (c) 2024 Someone\nAll rights reserved."
        + "\n" * 9
        + (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
            "If a copy of the MPL was not distributed with this file, You can obtain one."
        ),
    }
    rows = [(None, name, "COPYING", text) for name, text in texts.items()]
    files_df = make_df(
        spark, rows, "doc_id long, repo string, path string, text string"
    )
    actual = {row.repo: row.license for row in scan_licenses(files_df).collect()}
    assert actual == {name: name for name in texts}


def test_detects_long_licenses_by_body_regardless_of_leading_text(spark, full_texts):
    # The copyright line and the preface are synthetic.
    copyright_line = "Copyright (c) 2024 Acme\n\n"
    preface = "Widgets\nA kit for making things\n\nIts terms follow.\n\n"
    files = []
    for name in LONG_LICENCES:
        text = full_texts[name]
        assert len(text) > 5_000
        body = text.strip().split("\n", 3)[3]
        variants = {
            "held": copyright_line + text,
            "prefaced": preface + text,
            "untitled": copyright_line + body,
        }
        for folder, variant in variants.items():
            files += [
                (name, f"{folder}/COPYING", variant),
                (name, f"{folder}/src/a.c", "code"),
            ]
    actual = run_license_scan(spark, files)
    assert len(actual) == len(files)
    for row in actual:
        assert (row.path, row.license) == (row.path, row.repo)
        assert row.similarity > 0.95


def test_detects_title_after_copyright_lines(spark, full_texts):
    # Synthetic input: copyright lines, then the AGPL title above the nearly identical GPL body.
    copyright_lines = "Copyright (c) 2024 Acme\n" * 5_000 + "All rights reserved.\n\n"
    title = "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n"
    body = full_texts["GPL-3.0"].split("\n", 2)[2]
    [row] = run_license_scan(spark, [("r", "COPYING", copyright_lines + title + body)])
    assert row.license == "AGPL-3.0"
