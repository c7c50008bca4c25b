"""Jobs that run the operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text). Each job covers every row of its input table; long values are replaced by hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.chat_repair import repair_conversations
from tillsight.llm.decontamination import compute_benchmark_overlap
from tillsight.llm.frames import extract_words
from tillsight.llm.html_extraction import extract_main_text
from tillsight.llm.mixing import MixConfig, compute_mix_allocations, cycle_weights
from tillsight.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tillsight.llm.quality_rules import apply_quality_rules
from tillsight.llm.simhash import group_near_duplicates
from tillsight.llm.substring_dedup import remove_repeated_spans
from tillsight.sources.tables import table_path

TRAINING_MIX = MixConfig(weights=cycle_weights(3, 1, 2), budgets=(1.5,), max_epochs=2)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def held_out() -> Column:
    """Return a predicate for the classifier's holdout set, about a third of the documents."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the ``labels`` table, excluding the holdout set."""
    return fit_quality_model(docs, read(spark, data_dir, "labels").filter(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is in the holdout set."""
    docs = read(spark, data_dir, "documents")
    scores = score_quality(docs, train_quality_classifier(spark, docs, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language baseline, and filter result."""
    return apply_quality_rules(read(spark, data_dir, "documents"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML and report the edits that repaired its role order."""
    return repair_conversations(read(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed duplicate spans (35+ words) and hash the remaining words."""
    deduped = remove_repeated_spans(read(spark, data_dir, "documents")).withColumn(
        "kept", extract_words("kept_text")
    )
    return deduped.select(
        "document.doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
        "spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a hash of the matched item ids."""
    docs = read(spark, data_dir, "documents")
    overlap = compute_benchmark_overlap(docs, read(spark, data_dir, "benchmark"))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    allocations = compute_mix_allocations(
        read(spark, data_dir, "documents"), TRAINING_MIX
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
