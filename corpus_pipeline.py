"""Build a training mix from raw documents in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes the output of the previous stage and the directory containing ``labels`` and
``benchmark``. All stages except the last preserve the input columns. See each operator for how it
handles nulls, empty text and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.decontamination import remove_contaminated
from tillsight.llm.frames import store
from tillsight.llm.jobs import TRAINING_MIX, train_quality_classifier, read
from tillsight.llm.mixing import mix_documents
from tillsight.llm.quality_classifier import filter_by_quality
from tillsight.llm.simhash import remove_near_duplicates
from tillsight.llm.substring_dedup import deduplicate_substrings
from tillsight.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and use it to filter the corpus."""
    return filter_by_quality(docs, train_quality_classifier(spark, docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 35 or more words and drop documents with no words left."""
    return deduplicate_substrings(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps with the benchmark."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each epoch in which the training mix includes it."""
    return mix_documents(docs, TRAINING_MIX).drop("budget")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
