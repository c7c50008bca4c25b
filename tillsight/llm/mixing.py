"""Mix the sources of a corpus to target weights using deterministic hash-based sampling.

Each source is repeated for as many full epochs as its target allows, plus a partial epoch of the
documents whose sampling hash (``ticket``) is below a threshold. The threshold comes from a
histogram of word counts by hash bucket. Only the bucket containing the target is refined, until it
holds a single hash value. Documents are never sorted or shuffled, regardless of source size.

All budgets use the same hashes, so mixes are nested: each is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.frames import WORD_PATTERN, store, extract_words
from tillsight.operators.joins import join_null_safe
from tillsight.runtime import collect_bounded, create_literal_df

Source = str | None
WeightFunction = Callable[[list[Source]], Mapping[Source, float]]

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10
# The plan is broadcast, with one row per source and budget. Larger plans fail rather than truncate.
MAX_PLAN_ROWS = 100_000

_BOUNDARY_SCHEMA = "source string, budget double, coarse long, wanted double"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sorted
    sources; sources without a weight are excluded. Each entry in ``budgets`` sets the size of one
    mix as a multiple of the corpus word count. Every source is capped at ``max_epochs`` epochs.
    """

    weights: Mapping[Source, float] | WeightFunction
    budgets: Sequence[float] = (1.0,)
    max_epochs: float = 1.0
    seed: int = 42

    def __post_init__(self):
        if not self.budgets or min(*self.budgets, self.max_epochs) < 0:
            raise ValueError(
                "There must be a budget, and neither it nor max_epochs negative."
            )


def cycle_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns the weights to the sorted sources round-robin."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def compute_mix_allocations(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, budget, source_size, target, copies`` per row and budget.

    Sizes are in words. A source's sampled size deviates from its target by at most half the
    document at the threshold. Sources sort by code point, with null as its own source, last. Null
    texts and texts without words get zero copies; long texts are not truncated. Null ids are
    allowed. Duplicate rows share a hash, so they count as one document and are sampled together.
    Empty input gives empty output.
    """
    doc_sizes = store(docs.select("doc_id", *_sampling_columns(config)))
    with_plan = join_null_safe(
        doc_sizes, F.broadcast(_build_sampling_plan(doc_sizes, config)), ["source"]
    )
    copies = F.when(F.col("size") > 0, _copy_count()).otherwise(0).alias("copies")
    return with_plan.select(
        "doc_id", "source", "size", "budget", "source_size", "target", copies
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows per ``compute_mix_allocations``, adding ``budget`` and a 1-based ``epoch``.

    Existing columns with these two names are overwritten; all others are preserved.
    """
    source, size, sampling_hash = _sampling_columns(config)
    plan = _build_sampling_plan(store(docs.select(source, size, sampling_hash)), config)
    hashed_docs = (
        docs.drop("budget", "epoch")
        .filter(F.col("text").rlike(WORD_PATTERN))
        .select(source, sampling_hash, F.struct("*").alias("document"))
    )
    epochs = F.when(_copy_count() > 0, F.sequence(F.lit(1), _copy_count()))
    return join_null_safe(hashed_docs, F.broadcast(plan), ["source"]).select(
        "document.*", "budget", F.explode(epochs).alias("epoch")
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing any excess over a source's epoch cap."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(shares.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            remaining_words * shares[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def _sampling_columns(config: MixConfig) -> tuple[Column, Column, Column]:
    sampling_hash = F.xxhash64("doc_id", "text", F.lit(config.seed))
    return (
        F.col("source").cast("string").alias("source"),
        F.size(extract_words("text")).cast("long").alias("size"),
        F.shiftrightunsigned(sampling_hash, 64 - SAMPLING_HASH_BITS).alias("ticket"),
    )


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("ticket") < F.col("threshold")).cast("int")


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the full ``epochs`` and partial-epoch ``threshold`` for each source and budget."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    sizes = dict(
        collect_bounded(totals, MAX_PLAN_ROWS // len(config.budgets), "sources")
    )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = config.weights(sources) if callable(config.weights) else config.weights
    targets = {
        (source, float(budget)): target
        for budget in config.budgets
        for source, target in compute_source_targets(
            sizes, weights, budget, config.max_epochs
        ).items()
    }
    epoch_splits = {
        key: divmod(target, sizes[key[0]] or 1) for key, target in targets.items()
    }
    remainders = {
        key: float(remainder)
        for key, (_, remainder) in epoch_splits.items()
        if remainder
    }
    thresholds = _find_sampling_thresholds(doc_sizes, remainders)
    return create_literal_df(
        doc_sizes.sparkSession,
        [
            (
                *key,
                sizes[key[0]],
                float(target),
                epoch_splits[key][0],
                thresholds.get(key, 0),
            )
            for key, target in targets.items()
        ],
        "source string, budget double, source_size long, target double, epochs int, threshold long",
    )


def _find_sampling_thresholds(
    doc_sizes: DataFrame, target_words: Mapping[tuple, float]
) -> dict[tuple, int]:
    """Find the hash threshold that best matches the target word count per source and budget."""
    thresholds = {}
    boundaries = [(*key, 0, n_words) for key, n_words in target_words.items()]
    bits = SAMPLING_HASH_BITS
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    while boundaries:
        pending_buckets = create_literal_df(
            doc_sizes.sparkSession, boundaries, _BOUNDARY_SCHEMA
        )
        bucketed = doc_sizes.filter(F.col("size") > 0).withColumns(
            {
                "coarse": F.shiftright("ticket", bits),
                "bucket": F.shiftright("ticket", bits - BUCKET_BITS),
            }
        )
        boundary_buckets = (
            join_null_safe(bucketed, F.broadcast(pending_buckets), ["source", "coarse"])
            .groupBy("source", "budget", "wanted", "bucket")
            .agg(
                F.sum("size").alias("words"),
                F.min("ticket").alias("least"),
                F.max("ticket").alias("greatest"),
            )
            .withColumn("rest", F.col("wanted") - (cumulative_words - F.col("words")))
            .filter((F.col("rest") > 0) & (F.col("rest") <= F.col("words")))
        )
        rows = collect_bounded(boundary_buckets, len(boundaries), "boundary buckets")
        boundaries, bits = [], bits - BUCKET_BITS
        for row in rows:
            if row.least == row.greatest:
                thresholds[row.source, row.budget] = row.least + (
                    2 * row.rest >= row.words
                )
            else:
                boundaries.append((row.source, row.budget, row.bucket, row.rest))
    return thresholds
