"""Test source mixing against a reference that sorts each source and truncates it at its target."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan
from tests.llm.corpus import make_df, with_conflicting_columns, words
from tillsight.llm import jobs
from tillsight.llm.mixing import (
    MixConfig,
    _sampling_columns,
    compute_mix_allocations,
    mix_documents,
    compute_source_targets,
)


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 0}
    weights = {"a": 3, "b": 1, "c": 2, "d": 3}
    assert compute_source_targets(sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 1345,
        "c": 600,
        "d": 0,
    }
    assert compute_source_targets(sizes, {"a": 1, "b": 0}, 1.5, 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_sampling_thresholds_are_optimal_and_nested_across_budgets(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 40), "hot" if n % 5 else "cold")
        for n in range(12_000)
    ]
    docs = make_corpus_df(spark, rows)
    config = MixConfig({"hot": 3, "cold": 1}, budgets=(0.1, 0.6, 1.3), max_epochs=2)
    sampling_keys = dict(docs.select("doc_id", _sampling_columns(config)[2]).collect())
    allocations = compute_mix_allocations(docs, config)
    assert "hashpartitioning" not in get_physical_plan(
        allocations
    ) and "Sort" not in get_physical_plan(allocations)

    allocations = sorted(
        allocations.collect(), key=lambda row: (sampling_keys[row.doc_id], row.budget)
    )
    for group_key in {(row.source, row.budget) for row in allocations}:
        group_rows = [
            row for row in allocations if (row.source, row.budget) == group_key
        ]
        cumulative_sizes = accumulate(row.size for row in group_rows + group_rows)
        min_error = min(abs(size - group_rows[0].target) for size in cumulative_sizes)
        sampled_size = sum(row.size * row.copies for row in group_rows)
        assert abs(sampled_size - group_rows[0].target) == pytest.approx(min_error)
    for small, medium, large in zip(
        allocations[::3], allocations[1::3], allocations[2::3]
    ):
        assert small.copies <= medium.copies <= large.copies <= 2


EDGE_CASE_ROWS = [
    (1, None, "empty"),
    (2, " ", "a"),
    (3, "one two", "a"),
    (3, "one two", "a"),
    (None, "w " * 6, "B"),
    (4, "w " * 100_000, "é"),
    *((n, "w " * 1000, None) for n in range(10, 110)),
]


def test_allocations_for_edge_case_rows(spark):
    allocations = compute_mix_allocations(
        make_corpus_df(spark, EDGE_CASE_ROWS), jobs.TRAINING_MIX
    ).collect()
    remaining_budget = 1.5 * 200_010 - 20
    targets = {
        "B": 12,
        "a": 8,
        "empty": 0,
        "é": 200_000,
        None: remaining_budget - 200_000,
    }
    assert {row.source: row.target for row in allocations} == targets
    assert len(allocations) == len(EDGE_CASE_ROWS)
    copies = {row.doc_id: row.copies for row in allocations}
    assert [copies[doc_id] for doc_id in (1, 2, 3, None, 4, 10)] == [0, 0, 2, 2, 2, 1]


def test_emits_rows_once_per_epoch(spark):
    docs = make_corpus_df(spark, EDGE_CASE_ROWS)
    mixed_df = mix_documents(docs.withColumn("epoch", F.lit("old")), jobs.TRAINING_MIX)
    assert mixed_df.columns == [*docs.columns, "budget", "epoch"]
    epoch_counts = Counter((row.doc_id, row.epoch) for row in mixed_df.collect())
    assert (
        epoch_counts[3, 1] == epoch_counts[3, 2] == 2
        and epoch_counts[None, 2] == 1
        and epoch_counts.total() == 108
    )


def test_empty_input(spark):
    assert mix_documents(make_corpus_df(spark, []), jobs.TRAINING_MIX).isEmpty()
    assert compute_mix_allocations(
        make_corpus_df(spark, []), jobs.TRAINING_MIX
    ).isEmpty()


def test_report_on_sample_corpus(spark, medium_dir):
    docs = jobs.read(spark, medium_dir, "documents").collect()
    sizes = {row.doc_id: len(words(row.text)) for row in docs}
    report = jobs.source_mix(spark, medium_dir).collect()
    assert {row.doc_id: row.size for row in report} == sizes
    targets = {row.source: row.target for row in report}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert sorted(report) == sorted(jobs.source_mix(spark, medium_dir).collect())
