"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import simulate_executor_loss, get_physical_plan
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_low_quality_text,
    prose,
    with_conflicting_columns,
)
from tillsight.llm import decontamination, licenses
from tillsight.llm.batches import rebatch_by_group
from tillsight.llm.frames import store

QUESTION, PASSAGE = prose(900, 30), prose(901, 60)
TEXTS = {
    **{n: prose(n) for n in range(60)},
    **{n: make_low_quality_text(n) for n in range(60, 90)},
    100: prose(0),
    101: prose(1).lower(),
    102: f"{prose(102)}\n{PASSAGE}",
    103: f"{PASSAGE}\n{prose(103)}",
    104: f"{prose(104)} {QUESTION}",
    105: None,
    106: "",
    None: prose(107),
}


def write_corpus(spark, data_dir, texts):
    rows = [
        (n, text, None, f"s{(n or 0) % 3}" if n != 5 else None) for n, text in texts
    ]
    docs = make_df(spark, rows, "doc_id long, text string, lang string, source string")
    labels = [(n, int(n < 60)) for n, _ in texts if n in range(90)]
    tables = {
        "documents": with_conflicting_columns(
            docs.withColumn("n_chars", F.length("text").cast("long"))
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture
def failing_executors(spark, monkeypatch):
    """Simulate the loss of all executors after every Parquet write."""
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)


def test_each_stage_removes_expected_content(spark, tmp_path, failing_executors):
    docs = input_df = write_corpus(spark, tmp_path, [*TEXTS.items(), (2, TEXTS[2])])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = store(stage(spark, docs, str(tmp_path)))
        results[name] = docs.collect()

    ids = {
        name: Counter(row.doc_id for row in rows if row.text)
        for name, rows in results.items()
    }
    clean_ids = Counter([*range(60), 102, 103, None])
    assert ids["quality_classifier"] == clean_ids + Counter([2, 100, 101, 104])
    assert (
        ids["simhash_near_dedup"]
        == ids["substring_dedup"]
        == clean_ids + Counter([104])
    )
    assert ids["benchmark_decontamination"] == clean_ids
    assert max(ids["source_mixing"].values()) == 2
    assert ids["source_mixing"].total() == pytest.approx(1.5 * clean_ids.total(), abs=2)
    for row in results["source_mixing"]:
        assert row.text == prose(107 if row.doc_id is None else row.doc_id)
        assert row.n_chars == len(row.text)


def test_empty_input(spark, tmp_path):
    docs = write_corpus(spark, tmp_path, [])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [*docs.columns, "epoch"] and mixed_df.isEmpty()


def test_license_scan_and_decontamination_use_no_python_udfs(spark, monkeypatch):
    plans = []

    def capture_plan_and_store(df):
        plans.append(get_physical_plan(df))
        return store(df)

    monkeypatch.setattr(licenses, "store", capture_plan_and_store)
    monkeypatch.setattr(decontamination, "store", capture_plan_and_store)
    docs = make_documents_df(spark, [(1, "All rights reserved.")])
    capture_plan_and_store(
        licenses.scan_licenses(
            docs.withColumns({"repo": F.lit("r"), "path": F.lit("a")})
        )
    )
    capture_plan_and_store(
        decontamination.compute_benchmark_overlap(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        )
    )
    assert not any(
        marker in plan for plan in plans for marker in ("Python", "InPandas", "InArrow")
    )


def test_rebatch_splits_only_at_group_boundaries_or_null_keys():
    groups = [1, 1, 1, 1, 2, 3, 3, None, None, None, None, 4]
    batches = pa.table({"group": groups}).to_batches(max_chunksize=2)
    rebatched = [
        table["group"].to_pylist() for table in rebatch_by_group(batches, "group", 3)
    ]
    assert rebatched == [[1, 1, 1, 1], [2, 3, 3], [None, None, None], [None, 4]]
