"""Remove duplicate substrings from a corpus using one FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size, so the text is
sharded by content instead. Each window of words has an anchor (minimizer): the minimum hash of its
shorter n-grams. Identical windows share an anchor, and all windows with that anchor are routed to
one shard. Windows whose anchor occurs only once cannot be duplicates and are skipped. Each shard's
passages are then queried against its index. Hashes are used only for routing; the index detects
duplicates by comparing the actual words.

Hot anchors are salted across several shards. Each of those shards forwards one copy of every
distinct window to another pass, which uses the whole window as the anchor.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.anchors import RUNS_SCHEMA, anchor_runs
from tillsight.llm.batches import (
    make_batched_udf,
    rebatch_by_group,
    make_vectorized_udf,
)
from tillsight.llm.fm_index import FMIndex
from tillsight.llm.frames import (
    broadcast_if_small,
    document_key,
    merge_spans,
    store,
    encode_utf8,
)
from tillsight.runtime import repartition_without_coalescing, union_all

# Maximum windows per passage. The longest passage determines a shard's number of search steps.
PASSAGE_WINDOWS = 256

_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))


@dataclass(frozen=True)
class RepeatSearch:
    """Settings for the duplicate substring search. Only ``window`` affects the result.

    Attributes:
        window: Minimum length of a duplicate, in words.
        anchor_words: Length of an anchor n-gram, in words.
        shard_words: Approximate number of words per index.
        crowd: Skew threshold. Anchors with more occurrences are salted across shards.
    """

    window: int = 35
    anchor_words: int = 12
    shard_words: int = 500_000
    crowd: int = 256

    def __post_init__(self):
        if min(self.window, self.anchor_words) < 1 or self.crowd < 4:
            raise ValueError(
                "window and anchor_words must be positive, and crowd at least 4."
            )
        if self.shard_words < 4 * (self.window + PASSAGE_WINDOWS):
            raise ValueError("shard_words must leave room for several passages.")


def remove_repeated_spans(
    docs: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Returns one row per input row: ``document`` (the input row as a struct), ``kept_text``,
    ``n_removed`` and ``spans`` (the removed words as zero-based, half-open ranges).

    All occurrences are removed, including the first and those within a single document. The
    remaining text keeps its whitespace. Null, empty and short texts are unchanged, and long texts
    are searched in full. Each row is a separate document regardless of ``doc_id``, so duplicate
    rows match each other. Empty input produces empty output.
    """
    spans = store(
        _find_repeated_ranges(docs, search)
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
        .select("key", merge_spans(F.col("ranges")).alias("spans"))
    )
    text = F.col("document.text")
    affected_text = encode_utf8(F.when(F.isnotnull("spans"), text))
    deduped_text = make_batched_udf(docs.sparkSession, _remove_spans, "binary")(
        affected_text, "spans"
    )
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        docs.select(document_key(docs).alias("key"), F.struct("*").alias("document"))
        .join(broadcast_if_small(spans), "key", "left")
        .select(
            "document",
            F.coalesce(deduped_text.cast("string"), text).alias("kept_text"),
            F.zeroifnull(n_removed).cast("long").alias("n_removed"),
            F.coalesce("spans", F.array()).alias("spans"),
        )
    )


def deduplicate_substrings(
    docs: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Remove duplicate substrings and drop documents that become empty as a result.

    Recomputes ``n_chars`` if present. See ``remove_repeated_spans`` for edge cases.
    """
    deduped_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        deduped_doc = deduped_doc.withField("n_chars", length)
    is_unchanged = F.col("n_removed") == 0
    has_words = F.col("kept_text") != ""
    output_rows = F.when(is_unchanged, F.array("document")).when(
        has_words, F.array(deduped_doc)
    )
    # Use a generator because a filter would be pushed down and evaluate the removal UDF twice.
    return remove_repeated_spans(docs, search).select(F.inline(output_rows))


def _find_repeated_ranges(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return ``key, start, end`` word ranges covering all duplicate windows. Ranges may overlap."""
    segments = docs.select(
        document_key(docs).alias("key"), F.lit(0).alias("start"), "text"
    )
    search = replace(search, anchor_words=min(search.anchor_words, search.window))
    key_type = segments.schema["key"].dataType.simpleString()
    range_dfs = []
    while True:
        shards = repartition_without_coalescing(
            _find_candidate_passages(segments, search), "home"
        ).sortWithinPartitions("home")
        results = store(
            shards.mapInArrow(
                partial(_search_shards, search),
                f"key {key_type}, start int, end int, text string",
            )
        )
        range_dfs.append(results.filter(F.col("text").isNull()).drop("text"))
        segments = results.filter(F.col("text").isNotNull()).drop("end")
        if segments.isEmpty():
            return union_all(range_dfs)
        search = replace(search, anchor_words=search.window)


def _find_candidate_passages(segments: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the passages that may contain duplicates, with their shard key in ``home``.

    ``together`` equals ``home``, or is null if the passage's anchors are already salted.
    """
    segments = segments.select(
        F.struct("key", "start", F.octet_length("text").alias("size")).alias("piece"),
        "text",
    )
    extract_passages_udf = make_batched_udf(
        segments.sparkSession,
        partial(_extract_passages, search.window),
        "array<struct<home:long,split:boolean,first:int,n_words:int,text:binary>>",
    )
    return (
        segments.join(_route_anchor_runs(segments, search), "piece")
        .select("piece", F.inline(extract_passages_udf(encode_utf8("text"), "routes")))
        .select(
            "piece.key",
            (F.col("piece.start") + F.col("first")).alias("start"),
            "n_words",
            F.col("text").cast("string"),
            "home",
            F.when(~F.col("split"), F.col("home")).alias("together"),
        )
    )


def _route_anchor_runs(segments: DataFrame, search: RepeatSearch) -> DataFrame:
    """Assign a shard key to each run whose anchor occurs more than once.

    Returns each segment's routes as ``[first window, end, shard key, salt bucket count]``.

    The shard key is derived from the locations where the anchor occurs. Adjacent anchors in
    duplicated text share those locations, so they usually get the same key and are shuffled as a
    single passage.
    """
    find_runs = partial(
        anchor_runs, search.window, search.anchor_words, PASSAGE_WINDOWS
    )
    anchor_runs_udf = make_vectorized_udf(segments.sparkSession, find_runs, RUNS_SCHEMA)
    runs = store(segments.select("piece", anchor_runs_udf("text").alias("runs")))
    runs = runs.select("piece", F.inline("runs"))
    location_hash = F.xxhash64("piece", F.floor(F.col("first") / PASSAGE_WINDOWS))
    # Round the bucket count up to a power of two so anchors with similar counts are salted alike.
    log2_buckets = F.greatest(F.ceil(F.log2(F.col("count") / search.crowd)), F.lit(0))
    anchors = store(
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            F.max("recurs").alias("recurs"),
            F.min(location_hash).alias("place"),
        )
        .filter((F.col("count") > 1) | F.col("recurs"))
        .select("anchor", "place", F.pow(2, log2_buckets).cast("long").alias("parts"))
    )
    shard_key = F.xxhash64(
        "place", "parts", F.pmod(F.xxhash64("piece", "parts"), F.col("parts"))
    )
    return store(
        runs.join(anchors, "anchor")
        .groupBy("piece")
        .agg(F.collect_set(F.array("first", "end", shard_key, "parts")).alias("routes"))
    )


def _extract_passages(window: int, text: bytes, routes: list[list[int]]) -> list[tuple]:
    """Merge adjacent runs with the same shard key into passages. No two passages share a window."""
    merged_runs = []
    for start, end, shard_key, num_buckets in sorted(routes):
        if (
            merged_runs
            and merged_runs[-1][1:3] == [start, shard_key]
            and start % PASSAGE_WINDOWS
        ):
            merged_runs[-1][1] = end
        else:
            merged_runs.append([start, end, shard_key, num_buckets])
    offsets, passages = _get_word_offsets(text), []
    for start, end, shard_key, num_buckets in merged_runs:
        word_end = end + window - 1
        passage_text = text[offsets[start] : offsets[word_end]]
        passages.append(
            (shard_key, num_buckets > 1, start, word_end - start, passage_text)
        )
    return passages


def _search_shards(
    search: RepeatSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges (with null ``text``) and ranges that need another pass (with ``text``).

    Identical passages have the same matching statistics, so each distinct passage is queried once.
    """
    for shard in rebatch_by_group(batches, "together", search.shard_words, "n_words"):
        passages = shard.combine_chunks().to_batches()[0]
        texts = pc.ascii_rtrim_whitespace(passages["text"]).dictionary_encode()
        text_ids = texts.indices.to_numpy()
        _, first_indices, counts = np.unique(
            text_ids, return_index=True, return_counts=True
        )
        distinct_passages = passages.take(first_indices)
        words = pc.ascii_split_whitespace(texts.dictionary)
        symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
        stream = np.insert(symbols, words.offsets.to_numpy()[1:], 0)
        passage_lengths = distinct_passages["n_words"].to_numpy() + 1

        # Two occurrences are enough to detect a duplicate, so index at most two copies of a passage.
        second_copies = stream[np.repeat(counts > 1, passage_lengths)]
        index = FMIndex(np.concatenate([stream, second_copies]), search.window)
        match_lengths, index_rows = index.matching_statistics(stream, occurrences=2)
        is_duplicate = match_lengths >= search.window

        remaining_words = np.repeat(
            np.cumsum(passage_lengths) - 1, passage_lengths
        ) - np.arange(len(stream))
        is_salted = np.repeat(
            distinct_passages["together"].is_null().to_numpy(zero_copy_only=False),
            passage_lengths,
        )
        needs_next_pass = is_salted & ~is_duplicate & (remaining_words >= search.window)
        duplicate_positions = np.flatnonzero(is_salted & is_duplicate)
        needs_next_pass[
            duplicate_positions[
                np.unique(index_rows[duplicate_positions], return_index=True)[1]
            ]
        ] = True

        yield _windows_to_ranges(
            passages,
            is_duplicate[_get_passage_positions(text_ids, passage_lengths)],
            search.window,
            None,
        )
        yield _windows_to_ranges(
            distinct_passages, needs_next_pass, search.window, words
        )


def _get_passage_positions(passage_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the stream positions of the selected passages, given the lengths of all passages."""
    shifts = np.cumsum(lengths)[passage_ids] - np.cumsum(lengths[passage_ids])
    return np.repeat(shifts, lengths[passage_ids]) + np.arange(
        lengths[passage_ids].sum()
    )


def _windows_to_ranges(
    passages: pa.RecordBatch,
    window_mask: np.ndarray,
    window: int,
    words: pa.ListArray | None,
) -> pa.RecordBatch:
    """Convert each run of flagged windows in a shard's stream to a word range in its document."""
    starts, ends = np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
    passage_lengths = passages["n_words"].to_numpy() + 1
    stream_offsets = np.cumsum(passage_lengths) - passage_lengths
    passage_ids = stream_offsets.searchsorted(starts, "right") - 1
    starts, ends = (
        starts - stream_offsets[passage_ids],
        ends - stream_offsets[passage_ids] + window - 1,
    )
    if words is None:
        texts = [None] * len(passage_ids)
    else:
        texts = [
            b" ".join(words[passage_id].values[start:end].cast(pa.binary()).to_pylist())
            for passage_id, start, end in zip(passage_ids, starts, ends)
        ]
    doc_offsets = passages["start"].to_numpy()[passage_ids]
    return pa.record_batch(
        {
            "key": passages["key"].take(passage_ids),
            "start": pa.array(doc_offsets + starts, pa.int32()),
            "end": pa.array(doc_offsets + ends, pa.int32()),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )


def _remove_spans(text: bytes, spans: list[dict] | None) -> bytes | None:
    if not spans:
        return None
    word_indices = [span[bound] for span in spans for bound in ("start", "end")]
    boundaries = [0, *_get_word_offsets(text)[word_indices], len(text)]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return kept_text.rstrip() if boundaries[-2] == len(text) else kept_text


def _get_word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    is_space = np.frombuffer((b" " + text).translate(_IS_SPACE), bool)
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
