"""Test quality metrics against a Python reference, and filtering of clean and low-quality text."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    STOP_WORDS,
    make_df,
    make_low_quality_text,
    make_numbered_text,
    prose,
    with_conflicting_columns,
    words,
)
from tillsight.llm import jobs
from tillsight.llm.quality_rules import jensen_shannon_distance, apply_quality_rules


def run_quality_rules(spark, rows):
    return apply_quality_rules(
        with_conflicting_columns(
            make_df(spark, rows, "doc_id long, text string, lang string")
        )
    )


def compute_reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[pos : pos + 3]) for pos in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:pos] for pos, line in enumerate(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def make_keyword_text(seed):
    """Generate sentences that contain no stop words."""
    keywords = [
        word for word in prose(seed, 900).lower().split() if word.endswith("xx")
    ]
    return ". ".join(
        " ".join(keywords[pos : pos + 8]).capitalize()
        for pos in range(0, len(keywords), 8)
    )


CLEAN_ROWS = [
    (n, prose(n, 60 + 9 * n, lang), lang) for n in range(60) for lang in STOP_WORDS
]
CLEAN_ROWS += [(n, prose(n), None) for n in range(60, 70)]
CASES = {
    100: (None, "en", "too_short"),
    101: ("", None, "too_short"),
    102: ("a b c\n \n \na b c\na b c\r\n#*$%&|<>\xa0𝒳\x1c", "en", "too_short"),
    103: (
        f"{make_numbered_text('w', 50)} {make_numbered_text('w', 18)}",
        "en",
        "repetitive",
    ),
    104: (make_low_quality_text(0), "en", "odd_characters"),
    105: (make_low_quality_text(1), "en", "odd_characters"),
    106: (make_low_quality_text(2), "en", "repetitive"),
    107: (make_keyword_text(1), "en", "odd_words"),
    108: (prose(70, 400, "de"), "en", "odd_words"),
    109: (prose(71, 60, "de"), "en", None),
    110: (prose(72, 400, "de"), None, None),
    111: (make_low_quality_text(3), "rare", "odd_characters"),
    112: (prose(73, 30_000), "en", None),
    113: (prose(75, 400, "de"), "rare", None),
    114: (make_low_quality_text(4), "single", "odd_characters"),
    None: (prose(74), "en", None),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(doc_id, text, lang) for doc_id, (text, lang, _) in CASES.items()]
    return run_quality_rules(spark, CLEAN_ROWS + rows + rows[4:5]).collect()


def test_rejection_reasons(verdicts):
    assert len(verdicts) == len(CLEAN_ROWS) + len(CASES) + 1
    for row in verdicts:
        reason = CASES[row.doc_id][2] if row.doc_id in CASES else None
        assert (row.doc_id, row.reason, row.kept) == (
            row.doc_id,
            reason,
            reason is None,
        )


def test_edge_case_counts_match_reference(verdicts):
    for row in verdicts:
        if row.doc_id in CASES:
            assert row[1:7] == compute_reference_counts(CASES[row.doc_id][0])


def test_distance_is_null_when_check_is_skipped(verdicts):
    has_distances = {
        row.doc_id: (row.char_distance is not None, row.word_distance is not None)
        for row in verdicts
    }
    assert has_distances[100] == (False, False)
    assert (
        has_distances[109]
        == has_distances[110]
        == has_distances[111]
        == has_distances[113]
        == (True, False)
    )


def test_rejects_low_quality_text_when_no_language_has_enough_documents(spark):
    # Synthetic input: clean prose, one text in a caseless script, and one low-quality text.
    caseless = prose(5).lower().translate({ord("a") + n: 0x5D0 + n for n in range(26)})
    texts = [*map(prose, range(5)), caseless, make_low_quality_text(3)]
    actual = run_quality_rules(
        spark, [(n, text, f"lang{n}") for n, text in enumerate(texts)]
    ).collect()
    assert {row.doc_id: row.reason for row in actual if not row.kept} == {
        6: "odd_characters"
    }


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.2, 0.8], [0.2, 0.8]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs)
    )
    assert tuple(distances_df.first()) == pytest.approx((0, 1, 0.557923), abs=1e-6)


def test_empty_input(spark):
    assert run_quality_rules(spark, []).isEmpty()


def test_report_on_sample_corpus(spark, medium_dir):
    texts = dict(
        jobs.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    labels = dict(
        jobs.read(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    report = jobs.quality_verdicts(spark, medium_dir).collect()
    assert {row.doc_id: row[1:7] for row in report} == {
        n: compute_reference_counts(texts[n]) for n in texts
    }
    labeled_rows = [
        row for row in report if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) >= 0.98 * len(
        labeled_rows
    )
