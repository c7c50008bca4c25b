"""Test winnowing-based decontamination against a brute-force search for every benchmark n-gram."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_numbered_text,
    with_conflicting_columns,
)
from tillsight.llm import jobs
from tillsight.llm.decontamination import compute_benchmark_overlap, remove_contaminated


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_overlap(rows, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for pos in range(max(len(item_tokens) - window, 0) + 1 if item_tokens else 0):
            item_ids_by_ngram[tuple(item_tokens[pos : pos + window])].add(item_id)
    results = []
    for doc_id, text in rows:
        doc_tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for pos in range(len(doc_tokens) - size + 1):
                if (ngram := tuple(doc_tokens[pos : pos + size])) in item_ids_by_ngram:
                    hit_positions.update(range(pos, pos + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        contaminated = 0 < len(doc_tokens) <= 20 * len(hit_positions)
        results.append(
            (
                doc_id,
                len(doc_tokens),
                sorted(hit_positions),
                sorted(item_ids),
                contaminated,
            )
        )
    return results


def make_benchmark_df(spark, items):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def assert_matches_brute_force(spark, rows, items, window=13, **options):
    overlap_df = compute_benchmark_overlap(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        window,
        **options,
    )
    actual = []
    for row in overlap_df.collect():
        hit_positions = [pos for start, end in row.spans for pos in range(start, end)]
        assert row.n_hit == len(hit_positions)
        actual.append(
            (row.doc_id, row.n_words, hit_positions, row.item_ids, row.contaminated)
        )
    assert sorted(actual, key=repr) == sorted(
        brute_force_overlap(rows, items, window), key=repr
    )


EDGE_CASE_ITEMS = [
    (1, make_numbered_text("q", 30)),
    (1, make_numbered_text("q", 30)),
    (10, make_numbered_text("q", 14, first=20)),
    (2, "What is Ünï code?"),
    (3, None),
    (4, "?!"),
    (None, make_numbered_text("anonymous", 13)),
    (5, "again " * 20),
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, make_numbered_text("Q", 13, first=5).replace(" ", ",_")),
    (4, make_numbered_text("q", 12)),
    (5, f"{make_numbered_text('q', 34)} {make_numbered_text('q', 13)}"),
    (6, "what IS Ünï-code"),
    (7, "what is ünï code"),
    (8, f"{make_numbered_text('x', 247)} {make_numbered_text('q', 13)}"),
    (9, f"{make_numbered_text('x', 248)} {make_numbered_text('q', 13)}"),
    (10, f"{make_numbered_text('x', 50_000)} {make_numbered_text('anonymous', 13)}"),
    (11, "again " * 3000),
    (12, make_numbered_text("q", 20)),
    (12, make_numbered_text("q", 20)),
    (12, "clean"),
    (None, make_numbered_text("q", 15)),
]


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, EDGE_CASE_ITEMS)


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_matches_variable_length_items_with_small_vocabulary(spark, options):
    rng = random.Random(7)

    def make_text(length):
        return " ".join(rng.choices("abc", [10, 10, 1], k=length))

    items = [
        (0, "d"),
        (1, "c c"),
        (2, "c a c"),
        *((n, make_text(n)) for n in [*range(6, 16), 40, 90]),
    ]
    rows = [
        (n, make_text(rng.choice([3, 13, 300])) + " d" * (n % 9 == 0))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, items, **options)


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_matches_items_with_shared_boilerplate(spark, options):
    phrase = make_numbered_text("stock", 12)
    instruction = make_numbered_text("instruction", 15)
    templates = [
        f"{phrase} {{}}",
        f"{{}} {phrase}",
        f"{instruction} {{}}",
        f"{{0}} {phrase} {{0}}",
    ]
    item_texts = [
        template.format(make_numbered_text(f"own{n}x", 1 + n % 9))
        for template in templates
        for n in range(60)
    ]
    item_texts += [
        f"what is the name of {make_numbered_text(f'short{n}x', 1 + n % 3)}"
        for n in range(60)
    ]
    snippets = [phrase, instruction, "what is the name of", *item_texts[::7]]
    snippets += [text.rsplit(" ", 1)[0] for text in item_texts[::11]]
    doc_texts = [
        *snippets,
        *(
            f"{make_numbered_text('x', 9)} {text} {make_numbered_text('y', 9)}"
            for text in snippets
        ),
    ]
    assert_matches_brute_force(
        spark, list(enumerate(doc_texts)), list(enumerate(item_texts)), **options
    )


@pytest.mark.parametrize("window", [3, 40])
def test_finds_all_overlaps_with_custom_window_size(spark, window):
    lengths = [window - 1, window] * 30
    rows = [
        (n, f"before {make_numbered_text('q', size, first=n)} after")
        for n, size in enumerate(lengths)
    ]
    assert_matches_brute_force(
        spark, rows, [(1, make_numbered_text("q", 120))], window=window
    )


def test_removes_contaminated_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    clean_df = remove_contaminated(docs_df, make_benchmark_df(spark, EDGE_CASE_ITEMS))
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 4, 7, 9, 10, 12]


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS[:5], [])
    assert remove_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, EDGE_CASE_ITEMS)
    ).isEmpty()


def test_report_matches_brute_force_on_sample_corpus(spark, small_dir):
    rows = jobs.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    items = jobs.read(spark, small_dir, "benchmark").collect()

    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hash_item_ids(item_ids),
            contaminated,
        )
        for doc_id, n_words, hit_positions, item_ids, contaminated in brute_force_overlap(
            rows, items
        )
    ]
    report_df = jobs.benchmark_contamination(spark, small_dir).drop("spans")
    assert any(row[-1] for row in expected) and sorted(report_df.collect()) == sorted(
        expected
    )
