"""Test substring deduplication against a brute-force sliding-window search."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, make_numbered_text, words
from tillsight.llm import jobs
from tillsight.llm.substring_dedup import (
    RepeatSearch,
    _find_candidate_passages,
    remove_repeated_spans,
    deduplicate_substrings,
)


def brute_force_dedup(rows, window_size):
    tokenized_docs = [words(text) for _, text in rows]
    counts = Counter(
        ngram
        for tokens in tokenized_docs
        for ngram in zip(*(tokens[i:] for i in range(window_size)))
    )
    results = []
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        ngrams = enumerate(zip(*(tokens[i:] for i in range(window_size))))
        removed_positions = {
            pos + i
            for pos, ngram in ngrams
            if counts[ngram] > 1
            for i in range(window_size)
        }
        results.append(
            (
                doc_id,
                len(removed_positions),
                [
                    word
                    for pos, word in enumerate(tokens)
                    if pos not in removed_positions
                ],
            )
        )
    return results


def assert_matches_brute_force(spark, rows, search):
    result_rows = remove_repeated_spans(
        make_documents_df(spark, rows), search
    ).collect()
    actual = [
        (row.document.doc_id, row.n_removed, words(row.kept_text))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup(rows, search.window), key=repr
    )


def test_edge_case_rows_match_brute_force(spark):
    shared_passage = make_numbered_text("s", 35)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, f"before {shared_passage} after"),
        (5, shared_passage.replace(" ", "\x0b\r\n")),
        (6, make_numbered_text("s", 34)),
        (7, shared_passage.upper()),
        (8, shared_passage.replace(" ", "\xa0")),
        (9, "echo " * 35),
        (10, "écho " * 36),
        (11, f"{make_numbered_text('t', 40)} between {make_numbered_text('t', 40)}"),
        (12, make_numbered_text("long", 60_000)),
        (13, make_numbered_text("long", 700, first=41_000)),
        (14, make_numbered_text("twice", 50)),
        (14, make_numbered_text("twice", 50)),
        (14, make_numbered_text("once", 50)),
        (None, f"{make_numbered_text('n', 40)} {shared_passage}"),
        (None, make_numbered_text("m", 40)),
    ]
    assert_matches_brute_force(spark, rows, RepeatSearch())


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearch(window=9, anchor_words=5),
        RepeatSearch(window=8, anchor_words=1, shard_words=1100, crowd=16),
    ],
    ids=["plain", "everything_split"],
)
def test_small_vocabulary_matches_brute_force(spark, search):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.choice([5, 30, 600])))) for n in range(40)
    ]
    assert_matches_brute_force(spark, rows, search)


def make_skewed_rows():
    """Generate near-duplicates of one text, plus a phrase with many prefixes (only two match)."""
    original = make_numbered_text("w", 80).split()
    phrase = make_numbered_text("p", 30)
    near_duplicates = [
        " ".join([*original[: n % 80], f"edit{n}", *original[n % 80 :]])
        for n in range(300)
    ]
    contexts = [
        f"{make_numbered_text(f'c{min(n, 298)}_', 10)} {phrase} end{n}"
        for n in range(300)
    ]
    return list(enumerate(near_duplicates + contexts))


def test_finds_all_duplicates_with_skewed_anchors(spark):
    assert_matches_brute_force(spark, make_skewed_rows(), RepeatSearch(crowd=20))


def test_skewed_anchors_are_distributed_across_shards(spark):
    chunks_df = make_documents_df(spark, make_skewed_rows()).select(
        F.col("doc_id").alias("key"), F.lit(0).alias("start"), "text"
    )
    shard_sizes_df = (
        _find_candidate_passages(chunks_df, RepeatSearch(crowd=20))
        .groupBy("home")
        .agg(F.count_distinct("key"))
    )
    assert max(size for _, size in shard_sizes_df.collect()) < 45


def test_preserves_remaining_whitespace_and_schema(spark):
    shared_passage = make_numbered_text("s", 40)
    rows = [
        (1, f" a\n\nb {shared_passage}\nc\td "),
        (2, shared_passage),
        (3, f"e\n{shared_passage} "),
        (4, ""),
        (5, None),
    ]
    docs = make_documents_df(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(deduplicated_df.select("doc_id", "text", "n_chars").collect()) == [
        (1, " a\n\nb c\td ", 10),
        (3, "e", 1),
        (4, "", -1),
        (5, None, -1),
    ]


def test_empty_input(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_report_on_sample_corpus(spark, small_dir):
    rows = jobs.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(remaining_words) + n_removed,
            n_removed,
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_removed, remaining_words in brute_force_dedup(rows, 35)
    ]
    assert any(n_removed for _, _, n_removed, _ in expected)
    report = jobs.repeated_passages(spark, small_dir).drop("spans")
    assert sorted(report.collect()) == sorted(expected)
