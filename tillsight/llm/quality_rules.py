"""Reject texts whose character or word distribution is an outlier for their language.

Each text has two histograms: one of character classes, and one of its language's most common words
with an extra bin for all other words. Both are compared with the language's reference distribution
by Jensen-Shannon distance. References are estimated from the corpus itself: each language's mean
histogram is recomputed over the texts near the initial mean, so that outliers do not skew it. A
language with too few texts falls back to the character distribution of the whole corpus.

Sampling noise alone puts a short text far from any reference. The thresholds therefore increase as
texts get shorter, and a histogram's check is skipped below a minimum length.
"""

import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import partial
from string import punctuation

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import make_batched_udf
from tillsight.llm.frames import broadcast_if_small, store, encode_utf8

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "stop", "symbol", "other")

# Proportions are summed as fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
_HISTOGRAMS = ("char", "word")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    A text needs ``min_words`` words, with at most ``max_repeat_percent`` in repeated trigrams. Its
    distances are limited to ``max_char_distance`` and ``max_word_distance``, with a tolerance of
    ``chance_factor`` times the divergence expected from sampling noise at its length. These checks
    require at least ``min_judged_chars`` characters and ``min_judged_words`` words, respectively.
    A language needs ``min_reference_texts`` texts to get its own references. With fewer, characters
    are checked against the whole corpus, and the word check is skipped because word frequencies are
    not comparable across languages.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.16
    max_word_distance: float = 0.36
    chance_factor: float = 1.0
    min_judged_chars: int = 200
    min_judged_words: int = 80
    common_words: int = 24
    min_reference_texts: int = 10


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts, both distances and a ``kept`` flag for each ``doc_id, text, lang`` row.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in repeated trigrams). ``base_failed`` flags texts that are too short or repetitive; they are
    rejected and excluded from the references. ``reason`` names the first rule that failed.

    Null and empty texts have all-zero counts and fail as too short; long texts are not truncated.
    Rows with a null ``lang`` may be in any language, so they are grouped together and only their
    characters are checked. A distance is null if its check is skipped. Duplicate rows get identical
    results and each counts towards the references. Null ids are allowed. Empty input returns no rows.
    """
    texts = docs.select("doc_id", "text", F.struct("lang").alias("language"))
    profiles = _build_profiles(texts, rules)
    valid_profiles = profiles.filter(~F.col("base_failed"))
    total_distance = F.col("char_distance") + F.col("word_distance")
    references = _compute_trimmed_references(
        valid_profiles, rules.min_reference_texts, total_distance
    )
    pooled_distance = jensen_shannon_distance(
        _normalize_histogram("char"), _pooled_char_reference(valid_profiles)
    )

    should_check = {
        "char": F.col("char_total") >= rules.min_judged_chars,
        "word": (F.col("word_total") >= rules.min_judged_words)
        & F.isnotnull("language.lang"),
    }
    reason = (
        F.when(F.col("n_words") < rules.min_words, "too_short")
        .when(F.col("base_failed"), "repetitive")
        .when(
            _exceeds_distance_limit("char", rules.max_char_distance, rules),
            "odd_characters",
        )
        .when(
            _exceeds_distance_limit("word", rules.max_word_distance, rules), "odd_words"
        )
    )
    return (
        _with_distances(profiles, references)
        .withColumn("char_distance", F.coalesce("char_distance", pooled_distance))
        .withColumns(
            {
                f"{kind}_distance": F.when(
                    should_check[kind], F.col(f"{kind}_distance")
                )
                for kind in should_check
            }
        )
        .withColumn("reason", reason)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            F.isnull("reason").alias("kept"),
            "reason",
            "char_distance",
            "word_distance",
        )
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def divergence(p: Column, q: Column) -> Column:
        kl_terms = (
            F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return (next(kl_terms) + next(kl_terms)) / 2

    total = F.aggregate(
        F.zip_with(left, right, divergence), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.sqrt(F.abs(total))


def common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return each ``language``'s top words by document frequency, space-separated in rank order."""
    distinct_terms = make_batched_udf(
        texts.sparkSession, _extract_distinct_terms, "binary"
    )(encode_utf8("text")).cast("string")
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "word")
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return store(
        texts.select(
            "language.lang", F.explode_outer(F.split(distinct_terms, " ")).alias("word")
        )
        .filter(F.col("word") != "")
        .groupBy("lang", "word")
        .count()
        .withColumn("language", F.struct("lang"))
        # Spark applies this limit before the shuffle, so no task receives a language's full vocabulary.
        .withColumn("rank", rank)
        .filter(F.col("rank") <= top_n)
        .groupBy("language")
        .agg(F.array_join(ranked_words["word"], " ").alias("vocabulary"))
    )


def _build_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    profile_udf = make_batched_udf(
        texts.sparkSession,
        partial(_profile_text, rules.common_words),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "char_counts array<int>, char_total long, word_counts array<int>, word_total long",
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return store(
        _join_language(texts, common_words(texts, rules.common_words))
        .select(
            "doc_id",
            "language",
            profile_udf(encode_utf8("text"), encode_utf8("vocabulary")).alias(
                "profile"
            ),
        )
        .select("doc_id", "language", "profile.*")
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
    )


def _compute_trimmed_references(
    profiles: DataFrame, min_texts: int, distance: Column
) -> DataFrame:
    """Compute references from texts whose ``distance`` to the initial mean is at most the average."""
    scored = store(_with_distances(profiles, _compute_references(profiles, min_texts)))
    scaled_distance = F.round(distance * _FIXED_POINT_SCALE).cast("long")
    mean_distances = store(
        scored.groupBy("language").agg(F.avg(scaled_distance).alias("usual"))
    )
    return _compute_references(
        _join_language(scored, mean_distances).filter(
            scaled_distance <= F.col("usual")
        ),
        1,
    )


def _pooled_char_reference(profiles: DataFrame) -> Column:
    """Return the character reference pooled across languages, or null if there are no texts."""
    overrides = {"language": F.lit("any"), "word_counts": F.array().cast("array<int>")}
    corpus = store(
        profiles.select("char_counts", "char_total", "word_total").withColumns(
            overrides
        )
    )
    pooled = _compute_trimmed_references(corpus, 1, F.col("char_distance")).first()
    return F.lit(pooled.char_reference if pooled else None).cast("array<double>")


def _compute_references(profiles: DataFrame, min_texts: int) -> DataFrame:
    """Return mean ``char_reference`` and ``word_reference`` arrays for languages with enough texts."""
    bins = profiles.select(
        "language", F.posexplode(F.concat(*map(_normalize_histogram, _HISTOGRAMS)))
    )
    mean = (
        F.sum(F.round(F.col("col") * _FIXED_POINT_SCALE).cast("long"))
        / F.count("*")
        / _FIXED_POINT_SCALE
    )
    num_char_bins = len(CHARACTER_CLASSES)
    return store(
        bins.groupBy("language", "pos")
        .agg(mean.alias("share"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= min_texts)
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "share")))["share"].alias(
                "shares"
            )
        )
        .select(
            "language",
            F.slice("shares", 1, num_char_bins).alias("char_reference"),
            F.slice("shares", num_char_bins + 1, F.size("shares")).alias(
                "word_reference"
            ),
        )
    )


def _with_distances(profiles: DataFrame, references: DataFrame) -> DataFrame:
    distances = (
        jensen_shannon_distance(
            _normalize_histogram(kind), F.col(f"{kind}_reference")
        ).alias(f"{kind}_distance")
        for kind in _HISTOGRAMS
    )
    return _join_language(profiles, references).select(*profiles.columns, *distances)


def _join_language(df: DataFrame, language_lookup: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(language_lookup), "language", "left")


def _normalize_histogram(kind: str) -> Column:
    return F.transform(
        f"{kind}_counts", lambda n: n / F.greatest(f"{kind}_total", F.lit(1))
    )


def _exceeds_distance_limit(kind: str, limit: float, rules: QualityRules) -> Column:
    """Check whether a distance exceeds its limit, allowing for sampling noise.

    The expected divergence of n samples over k bins is (k - 1) / 8n nats.
    """
    sampling_noise = F.try_divide(
        F.size(f"{kind}_counts") - 1, 8 * np.log(2) * F.col(f"{kind}_total")
    )
    return (
        F.col(f"{kind}_distance") ** 2 > limit**2 + rules.chance_factor * sampling_noise
    )


def _profile_text(bins: int, data: bytes, vocabulary: bytes) -> tuple:
    words = data.split()
    term_counts = Counter(_extract_terms(data))
    lines = [line for line in data.split(b"\n") if line.strip()]
    char_counts = _count_char_classes(data.decode(errors="replace"))
    word_histogram = [term_counts[word] for word in vocabulary.split()]
    word_histogram += [0] * (bins - len(word_histogram)) + [
        term_counts.total() - sum(word_histogram)
    ]
    return (
        len(words),
        char_counts.total() - char_counts["space"],
        char_counts["symbol"],
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        [char_counts[name] for name in CHARACTER_CLASSES],
        char_counts.total(),
        word_histogram,
        term_counts.total(),
    )


def _extract_terms(data: bytes) -> list[bytes]:
    """Split into words after lowercasing ASCII letters and removing ASCII punctuation."""
    return data.lower().translate(None, punctuation.encode()).split()


def _extract_distinct_terms(data: bytes) -> bytes:
    return b" ".join(set(_extract_terms(data)))


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _count_char_classes(text: str) -> Counter:
    frequencies = np.bincount(np.frombuffer(text.encode("utf-32-le"), np.int32))
    code_points = np.flatnonzero(frequencies)
    counts = Counter()
    for code_point, frequency in zip(
        code_points.tolist(), frequencies[code_points].tolist()
    ):
        counts[_classify_char(chr(code_point))] += frequency
    return counts


def _classify_char(char: str) -> str:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return "capital" if category == "Lu" else "letter"
    if category[0] == "N":
        return "digit"
    if char in " \t\n\v\f\r":
        return "space"
    return "stop" if char in ".," else "symbol" if char in SYMBOLS else "other"
