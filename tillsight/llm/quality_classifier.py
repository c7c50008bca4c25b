"""Score text quality with a Naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each feature is scaled by its log-count ratio
between high- and low-quality texts, and a linear model with hinge loss is fitted on these vectors
by dual coordinate descent (Hsieh et al., 2008).

The n-grams are built from words and from word shapes such as ``Aa,`` or ``A!``. Shape features let
the model recognise low-quality patterns in out-of-vocabulary words.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillsight.llm.batches import make_batched_udf
from tillsight.llm.frames import broadcast_if_small, store, encode_utf8

# Slope of the sigmoid that maps a margin to a score; margins of +1 and -1 score 0.95 and 0.05.
SCORE_SLOPE = 3.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWERCASE_BYTES = ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + digits.encode() + _LOWERCASE_BYTES,
    b"A" * len(ascii_uppercase) + b"0" * len(digits) + b"a" * len(_LOWERCASE_BYTES),
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality model.

    Log-count ratios are computed from all labelled texts, excluding n-grams that occur in fewer
    than ``min_texts`` of them. The SVM is fitted on a hash-based sample of at most
    ``max_fit_rows`` texts and ``max_fit_ngrams`` n-grams in total. ``cost`` is the SVM's C
    parameter, which weights the hinge loss against the regularisation term.
    """

    hash_bits: int = 20
    smoothing: float = 1.0
    min_texts: int = 3
    cost: float = 10.0
    max_fit_rows: int = 20_000
    max_fit_ngrams: int = 10_000_000
    max_epochs: int = 40
    tolerance: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model, with a log-count ratio and a weight for each hashed n-gram."""

    hash_bits: int
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Return a score from 0 to 1, where 0.5 or more indicates high quality."""
        ngrams = ngrams_of(self.hash_bits, text)
        margin = (
            float(self.weights[ngrams] @ _l2_normalize(self.ratios[ngrams])) + self.bias
        )
        return float(0.5 + 0.5 * np.tanh(SCORE_SLOPE * margin / 2))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the texts whose ``doc_id`` has a ``quality`` of 1 (high) or 0 (low) in ``labels``.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate labels count
    once; duplicate documents count each time in the ratios and once in the SVM fit. With only one
    class, every text is assigned to that class; with no examples, every text scores 0.5.
    """
    labels = store(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("share"))
        .filter(F.col("share").isin(0, 1))
        .select("doc_id", (F.col("share") == 1).alias("good"))
    )
    ngrams_udf = make_batched_udf(
        docs.sparkSession, partial(ngrams_of, config.hash_bits), "array<int>"
    )
    examples = store(
        docs.select("doc_id", "text")
        .join(broadcast_if_small(labels), "doc_id")
        .select(
            F.xxhash64("doc_id", "text", F.lit(config.seed)).alias("draw"),
            "good",
            ngrams_udf(encode_utf8("text")).alias("ngrams"),
        )
    )
    ratios = _compute_log_count_ratios(examples, config)
    feature_indices, targets = _sample_examples(examples, config)
    feature_values = [_l2_normalize(ratios[indices]) for indices in feature_indices]
    weights, bias = dual_coordinate_descent(
        feature_indices, feature_values, targets, len(ratios), config
    )
    return QualityModel(config.hash_bits, ratios, weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= 0.5``) for each input row.

    A score depends only on the full text, so duplicate rows get the same score and null ids are
    allowed. Null and empty texts are scored on the bias alone. Empty input returns no rows.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(_score_column(docs, model) >= min_score)


def ngrams_of(hash_bits: int, text: bytes) -> np.ndarray:
    """Return the distinct hashes of a text's word n-grams (n <= 2) and shape n-grams (n <= 3).

    Each word shape also encodes whether its word repeats the previous one.
    """
    char_classes = np.frombuffer(b" " + text.translate(_WORD_SHAPE_TABLE), np.uint8)
    word_hashes = _hash_words(text.lower())
    shape_hashes = ~_hash_words(
        char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes()
    )
    shape_hashes[1:] += word_hashes[1:] == word_hashes[:-1]
    ngram_hashes = []
    for tokens, max_n in ((word_hashes, 2), (shape_hashes, 3)):
        ngram_hashes.append(tokens * _HASH_MULTIPLIER)
        for offset in range(1, max_n):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + tokens[offset:]) * _HASH_MULTIPLIER
            )
    indices = np.sort(
        (np.concatenate(ngram_hashes) >> np.uint64(64 - hash_bits)).astype(np.int32)
    )
    return np.concatenate([indices[:1], indices[1:][indices[1:] != indices[:-1]]])


def dual_coordinate_descent(
    feature_indices: list[np.ndarray],
    feature_values: list[np.ndarray],
    targets: list[int],
    num_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise hinge loss on sparse feature vectors.

    Each step optimises one example's dual variable, clipped to between 0 and the cost. The bias is
    the weight of an extra constant feature with value 1.
    """
    weights, bias = np.zeros(num_features), 0.0
    alphas = [0.0] * len(feature_indices)
    hessian_diag = [float(values @ values) + 1 for values in feature_values]
    rng = np.random.default_rng(config.seed)
    for _ in range(config.max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(feature_indices)).tolist():
            active_weights = weights.take(feature_indices[i])
            gradient = (
                targets[i] * (float(active_weights @ feature_values[i]) + bias) - 1
            )
            new_alpha = min(
                max(alphas[i] - gradient / hessian_diag[i], 0.0), config.cost
            )
            if step := (new_alpha - alphas[i]) * targets[i]:
                weights.put(
                    feature_indices[i], active_weights + step * feature_values[i]
                )
                bias, alphas[i] = bias + step, new_alpha
                max_violation = max(max_violation, abs(gradient))
        if max_violation < config.tolerance:
            break
    return weights, bias


def _compute_log_count_ratios(
    examples: DataFrame, config: TrainingConfig
) -> np.ndarray:
    counts = (
        examples.select("good", F.explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .filter(F.col("good") + F.col("bad") >= config.min_texts)
        .toArrow()
    )
    pos_counts, neg_counts = (counts[name].to_numpy() for name in ("good", "bad"))
    ratios = np.zeros(1 << config.hash_bits, np.float32)
    if pos_counts.any() and neg_counts.any():
        # Scale both classes to the same total first, so that smoothing favours neither.
        mean_total = (pos_counts.sum() + neg_counts.sum()) / 2
        pos_counts, neg_counts = (
            x * (mean_total / x.sum()) + config.smoothing
            for x in (pos_counts, neg_counts)
        )
        ratios[counts["ngram"].to_numpy()] = np.log(pos_counts / neg_counts)
    return ratios


def _sample_examples(
    examples: DataFrame, config: TrainingConfig
) -> tuple[list[np.ndarray], list[int]]:
    """Return n-grams and +1/-1 targets for the lowest-hash examples, up to the sample limits."""
    sizes = examples.select("draw", F.size("ngrams").alias("size"))
    candidates = sizes.orderBy("draw").limit(config.max_fit_rows).toArrow()
    sample_size = int(
        (np.cumsum(candidates["size"].to_numpy()) <= config.max_fit_ngrams).sum()
    )
    if not sample_size:
        return [], []
    selected = examples.filter(
        F.col("draw") <= candidates["draw"][sample_size - 1].as_py()
    )
    sample = selected.dropDuplicates(["draw"]).toArrow().sort_by("draw")
    feature_indices = [ngrams.values.to_numpy() for ngrams in sample["ngrams"]]
    return feature_indices, [
        1 if is_positive else -1 for is_positive in sample["good"].to_pylist()
    ]


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    # The broadcast size depends only on hash_bits: 8 MB by default.
    spark = docs.sparkSession
    broadcast_fields = spark.sparkContext.broadcast(vars(model))
    score_udf = make_batched_udf(
        spark, lambda text: QualityModel(**broadcast_fields.value).score(text), "double"
    )
    return score_udf(encode_utf8(docs["text"]))


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1)
