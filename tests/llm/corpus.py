"""Helpers for generating synthetic test documents."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key words score count size bucket home start end fingerprint component_id tied cut ranges "
    "document ticket spans n_words kept language good ngrams threshold epochs place outcome "
    "notice license"
).split()
STOP_WORDS = {
    "en": "the of and to a in is that for it with as was on be at by this from or an are not but",
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es",
}


def make_df(spark, rows, schema):
    """Create a multi-partition DataFrame from rows and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows):
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_numbered_text(prefix, count, first=0):
    """Generate text with ``count`` distinct, sequentially numbered words."""
    return " ".join(f"{prefix}{i}" for i in range(first, first + count))


def prose(seed, length=200, lang="en"):
    """Generate sentences that mix random pseudowords with stop words from ``lang``."""
    rng = random.Random(seed)
    stop_words = STOP_WORDS[lang].split()

    def sample_word():
        if rng.random() < 0.45:
            return rng.choices(
                stop_words, [1 / rank for rank in range(1, len(stop_words) + 1)]
            )[0]
        return "".join(
            rng.choices("bdfgklmnprst", k=2) + rng.choices("aeiou", k=2) + ["x"] * 2
        )

    sentences = (
        " ".join(sample_word() for _ in range(10)).capitalize()
        for _ in range(length // 10)
    )
    return ". ".join(sentences) + "."


def make_low_quality_text(seed, length=200):
    """Generate all-caps, symbol-heavy or repetitive text, depending on the seed."""
    clean_words = prose(seed, length).split()
    variants = (
        [f"{word.upper()}!!" for word in clean_words],
        [f"{word}$$$" for word in clean_words],
        [f"Spam{seed}"] * length,
    )
    return " ".join(variants[seed % 3])
