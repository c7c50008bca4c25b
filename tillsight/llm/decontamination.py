"""Find benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each sliding window of words is kept as a fingerprint. A window shared by
a document and a benchmark item selects the same k-gram in both, so joining on fingerprints finds
every shared window. Each seed match is then extended in both directions by comparing the words.

A boilerplate phrase can be the fingerprint of thousands of otherwise different items. A match on
such a hot key is extended only against items that share a full window around it with the document,
so the cost scales with the number of matches rather than with documents times items.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.frames import (
    broadcast_if_small,
    document_key,
    merge_spans,
    store,
    extract_words,
)
from tillsight.operators.joins import BROADCAST_THRESHOLD_BYTES, fits_broadcast

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20
# A fingerprint is a hot key if it occurs in more than this many distinct benchmark contexts.
HOT_KEY_THRESHOLD = 16
# Non-alphanumeric ASCII characters, listed individually since Java matches ranges more slowly.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
ALPHANUMERIC_WORD_PATTERN = f"[^{_SEPARATORS}]+"

_POSITION_MASK = 2**32 - 1


def compute_benchmark_overlap(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids, contaminated`` for each input row.

    A word is a hit if it is part of a match with ``window`` consecutive words of a benchmark item
    (``item_id, text``), or with an entire shorter item. ASCII case and punctuation are ignored.
    ``spans`` holds the hits as 0-based, half-open word ranges; ``item_ids`` holds the sorted IDs of
    the matched items.

    Null and empty texts have no words and match nothing; long texts are not truncated. Duplicate
    rows get identical results, and duplicate items count once. An item with a null ID produces hits
    but is not listed, and a null ``doc_id`` is processed normally. An empty benchmark has no hits.
    """
    hits_df = _find_hits(docs_df, benchmark, window, words_per_hit, broadcast_bytes)
    n_words = F.size(extract_words("text", ALPHANUMERIC_WORD_PATTERN)).cast("long")
    return (
        docs_df.select(document_key(docs_df).alias("key"), n_words.alias("n_words"))
        .join(hits_df, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
        )
    )


def remove_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop rows that ``compute_benchmark_overlap`` flags as contaminated, keeping all columns."""
    hits_df = _find_hits(
        docs_df, benchmark, window, words_per_hit, BROADCAST_THRESHOLD_BYTES
    )
    contaminated_df = broadcast_if_small(hits_df.filter("contaminated").select("key"))
    return docs_df.join(
        contaminated_df, document_key(docs_df) == contaminated_df["key"], "left_anti"
    )


def winnow(words_df: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    """Select the minimum-hash k-gram from every window of ``guarantee`` consecutive ``words``.

    Returns one row per input row, guarantee threshold and selected k-gram, with ``k`` and the
    1-based position ``at``. A k-gram spans just over half a window. Its position is packed into the
    low 32 bits of its hash, so taking the minimum also breaks ties in favour of the leftmost.
    """
    offsets = range(-1, max(guarantees))
    # Outer generators over a separate column run in codegen without copying, and the optimizer
    # does not infer filters from them that would recompute the column.
    return (
        words_df.withColumn(
            "hashes", F.transform("words", lambda word: F.xxhash64(word))
        )
        .select("*", F.posexplode_outer("hashes").alias("start", "hash"))
        .withColumns(
            {
                f"hash{offset}": F.get("hashes", F.col("start") + offset)
                for offset in offsets
            }
        )
        .withColumn("choices", F.array(*map(_select_kgram, guarantees)))
        .select(*words_df.columns, F.inline_outer("choices"))
        .filter(F.col("at").isNotNull())
    )


def _select_kgram(guarantee: int) -> Column:
    """Select the minimum-hash k-gram of the window at ``start``.

    ``at`` is null if the window is incomplete or the previous window selected the same k-gram.
    """
    k = guarantee // 2 + 1

    def hash_kgram(offset: int) -> Column:
        shifted_hashes = (F.shiftleft(f"hash{offset + i}", i) for i in range(k))
        high_bits = reduce(Column.bitwiseXOR, shifted_hashes).bitwiseAND(
            ~_POSITION_MASK
        )
        return high_bits.bitwiseOR(F.col("start") + (offset + 1))

    outgoing, *overlap, incoming = map(hash_kgram, range(-1, guarantee - k + 1))
    overlap_min = reduce(F.least, overlap, F.lit(None).cast("long"))
    window_min = F.least(overlap_min, incoming)
    is_new = (F.col("start") == 0) | (window_min != F.least(overlap_min, outgoing))
    position = F.when(
        incoming.isNotNull() & is_new, window_min.bitwiseAND(_POSITION_MASK).cast("int")
    )
    return F.struct(
        F.lit(guarantee).alias("guarantee"), F.lit(k).alias("k"), position.alias("at")
    )


def _find_hits(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int,
    words_per_hit: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return one row per document key that has at least one benchmark match."""
    if window < 1:
        raise ValueError("window must be positive.")
    item_seeds_df, guarantees = _build_item_seeds(benchmark, window)
    # Deduplicate shared passages, such as instructions, so each is compared with a document once.
    passages_df = store(item_seeds_df.drop("item_id").distinct())
    passage_items_df = store(item_seeds_df.select("passage", "item_id").distinct())
    hot_key_lengths = F.when(
        F.count("*") > HOT_KEY_THRESHOLD, F.collect_set("needed")
    ).alias("crowd_lengths")
    item_fingerprints_df = store(
        passages_df.groupBy("fingerprint").agg(hot_key_lengths)
    )
    match_lengths = F.when(F.isnotnull("crowd_lengths"), F.array("needed"))
    passages_df = store(
        passages_df.join(item_fingerprints_df, "fingerprint").select(
            "passage", "needed", "item", _seed_join_keys(F.col("item"), match_lengths)
        )
    )
    if fits_broadcast(passages_df, broadcast_bytes) and fits_broadcast(
        passage_items_df, broadcast_bytes
    ):
        passages_df = F.broadcast(passages_df)
        passage_items_df = F.broadcast(passage_items_df)

    left_length = _common_prefix_length(F.col("seed.before"), F.col("item.before"))
    right_length = _common_prefix_length(F.col("seed.after"), F.col("item.after"))
    match_span = F.struct(
        (F.col("at") - 1 - left_length).alias("start"),
        (F.col("at") - 1 + right_length).alias("end"),
    )
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return store(
        _build_document_seeds(
            docs_df, item_fingerprints_df, guarantees, window, broadcast_bytes
        )
        .select(
            "key",
            "n_words",
            "at",
            "seed",
            _seed_join_keys(F.col("seed"), F.col("crowd_lengths")),
        )
        .join(passages_df, "probe")
        .select("key", "n_words", "passage", "needed", match_span.alias("span"))
        .filter(F.col("span.end") - F.col("span.start") >= F.col("needed"))
        .join(passage_items_df, "passage")
        .groupBy("key", "n_words")
        .agg(
            F.collect_set("span").alias("found"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .withColumn("spans", merge_spans(F.col("found")))
        .select(
            "key",
            "spans",
            F.sort_array("item_ids").alias("item_ids"),
            n_hit.cast("long").alias("n_hit"),
            (n_hit.cast("long") * words_per_hit >= F.col("n_words")).alias(
                "contaminated"
            ),
        )
    )


def _build_item_seeds(benchmark: DataFrame, window: int) -> tuple[DataFrame, list[int]]:
    """Return item fingerprints with their context words, and the guarantee thresholds they need.

    Short items need denser fingerprints. Their thresholds are rounded down to a power of two, so
    documents are winnowed only a few times regardless of the number of distinct item lengths.
    """
    min_match_length = F.least(F.size("words"), F.lit(window))
    rounded_length = F.when(min_match_length == window, window).otherwise(
        F.pow(2, F.floor(F.log2(min_match_length)))
    )
    items_df = (
        benchmark.select("item_id", _lowercase_words().alias("words"))
        .filter(F.size("words") > 0)
        .withColumns(
            {"needed": min_match_length, "rounded": rounded_length.cast("int")}
        )
    )
    guarantees = sorted(
        row[0] for row in items_df.select("rounded").distinct().collect()
    ) or [window]
    kgrams_df = winnow(items_df, guarantees).filter(
        F.col("guarantee") == F.col("rounded")
    )
    seeds_df = _with_fingerprints(kgrams_df).select(
        "item_id", "fingerprint", "needed", _context_words(window).alias("item")
    )
    passage_hash = F.unhex(
        F.sha2(F.to_json(F.struct("fingerprint", "needed", "item")), 256)
    )
    return store(seeds_df.withColumn("passage", passage_hash)), guarantees


def _build_document_seeds(
    docs_df: DataFrame,
    item_fingerprints_df: DataFrame,
    guarantees: list[int],
    window: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return the document fingerprints that occur in the benchmark, with their context words.

    If the item fingerprints are small enough to broadcast, non-matches are dropped during the scan.
    Otherwise fingerprints are shuffled without their words and matches are joined back to the text.
    """
    texts_df = docs_df.select(document_key(docs_df).alias("key"), "text")
    doc_fingerprints_df = _with_fingerprints(
        winnow(texts_df.select("key", _lowercase_words().alias("words")), guarantees)
    )
    if fits_broadcast(item_fingerprints_df, broadcast_bytes):
        seeds_df = doc_fingerprints_df.join(
            F.broadcast(item_fingerprints_df), "fingerprint"
        )
    else:
        positions_df = store(
            doc_fingerprints_df.drop("words", "guarantee")
            .join(item_fingerprints_df, "fingerprint")
            .groupBy("key")
            .agg(F.collect_set(F.struct("k", "at", "crowd_lengths")).alias("places"))
        )
        matched_df = texts_df.join(positions_df, "key").select(
            "key", "places", _lowercase_words().alias("words")
        )
        seeds_df = _with_fingerprints(
            matched_df.select("key", "words", F.inline_outer("places"))
        )
    return seeds_df.select(
        "key",
        F.size("words").alias("n_words"),
        "fingerprint",
        "crowd_lengths",
        "at",
        _context_words(window).alias("seed"),
    )


def _lowercase_words() -> Column:
    """Tokenize ``text``, lowercasing only A-Z. Pure ASCII text uses the faster ``lower``."""
    is_ascii = F.octet_length("text") == F.length("text")
    translated = F.translate("text", ascii_uppercase, ascii_lowercase)
    return extract_words(
        F.when(is_ascii, F.lower("text")).otherwise(translated),
        ALPHANUMERIC_WORD_PATTERN,
    )


def _with_fingerprints(kgrams_df: DataFrame) -> DataFrame:
    return kgrams_df.withColumn(
        "fingerprint", F.xxhash64(F.slice("words", F.col("at"), F.col("k")))
    )


def _context_words(window: int) -> Column:
    """Return the words covered by all windows that contain a k-gram.

    ``before`` holds the preceding words, nearest first; ``after`` starts at the k-gram itself.
    """
    n_before = F.least(F.col("at") - 1, window - F.col("k"))
    return F.struct(
        F.reverse(F.slice("words", F.col("at") - n_before, n_before)).alias("before"),
        F.slice("words", F.col("at"), window).alias("after"),
    )


def _seed_join_keys(context: Column, match_lengths: Column) -> Column:
    """Explode a seed into join keys: its fingerprint or, for a hot key, one hash per window."""
    fingerprint = F.col("fingerprint")
    n_before = F.size(context["before"])
    words = F.concat(F.reverse(context["before"]), context["after"])

    def hash_windows(length: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.least(n_before, length - 1))
        return F.transform(
            F.filter(
                offsets, lambda offset: offset + F.size(context["after"]) >= length
            ),
            lambda offset: F.xxhash64(
                fingerprint, offset, F.slice(words, n_before - offset + 1, length)
            ),
        )

    join_keys = F.ifnull(
        F.flatten(F.transform(match_lengths, hash_windows)), F.array(fingerprint)
    )
    return F.explode_outer(join_keys).alias("probe")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")
