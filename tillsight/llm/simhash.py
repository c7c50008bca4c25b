"""Group near-duplicates by SimHash (Charikar, 2002), with pigeonring filtering (Qin and Xiao, 2018).

A fingerprint's bits are partitioned into a ring of m segments. If two fingerprints are within
Hamming distance d, some segment starts a chain whose first l segments differ in at most l * d / m
bits, for every l. Where that threshold is below one the segments are equal, so they serve as the
bucket key; the rest of the chain prunes candidate pairs before their full distance is computed.

Fingerprints in an oversized bucket share its key bits, so they can differ only in the remaining
bits. Those bits form a new ring, which splits the bucket without losing any matching pair.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillsight.llm.batches import make_batched_udf, rebatch_by_group
from tillsight.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    find_connected_components,
)
from tillsight.llm.frames import broadcast_if_small, store, encode_utf8
from tillsight.runtime import repartition_without_coalescing, union_all

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 65_536
MEMBER_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class SimHash:
    """Configuration for SimHash near-duplicate detection.

    Fingerprints use shingles of ``shingle_words`` words and match within Hamming distance
    ``max_distance``. The other settings affect only performance: the ring has ``spare_segments``
    more segments than ``max_distance``, and buckets with over ``max_bucket`` fingerprints are split.
    """

    shingle_words: int = 3
    max_distance: int = 2
    spare_segments: int = 1
    max_bucket: int = 512

    def __post_init__(self):
        if min(self.shingle_words, self.spare_segments, self.max_bucket) < 1:
            raise ValueError(
                "shingle_words, spare_segments and max_bucket must be positive."
            )
        if self.max_distance < 0 or self.segments > 64:
            raise ValueError(
                "max_distance must not be negative, nor the segments more than 64."
            )

    @property
    def segments(self) -> int:
        """The number of segments in a ring."""
        return self.max_distance + self.spare_segments

    @property
    def budgets(self) -> list[int]:
        """The maximum Hamming distance for each chain prefix, starting with one segment."""
        lengths = range(1, self.segments + 1)
        return [length * self.max_distance // self.segments for length in lengths]


def group_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, possibly its own. Words
    are split on ASCII whitespace, with A to Z lowercased. Long texts are not truncated; a text
    shorter than a shingle forms one shingle, and a null or empty text has fingerprint zero, which
    matches like any other. Ids must be integers. Duplicate rows get identical results, groups with
    the same smallest id are merged, and rows with a null id belong to no group. Empty input returns
    no rows.
    """
    fingerprint_udf = make_batched_udf(
        docs.sparkSession, partial(fingerprint_of, method.shingle_words), "long"
    )
    fingerprints = store(
        docs.select("doc_id", fingerprint_udf(encode_utf8("text")).alias("fingerprint"))
    )
    nodes = fingerprints.select(
        F.col("doc_id").cast("long").alias("node"), "fingerprint"
    ).dropna()
    return fingerprints.join(
        link_fingerprints(nodes, method), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias(
            "component_id"
        ),
    )


def remove_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, with all columns.

    Ties on that id are broken arbitrarily. Rows with a null id belong to no group and are all kept.
    """
    is_representative = F.bool_or(F.col("doc_id") == F.col("component_id")).alias(
        "leads"
    )
    duplicate_ids = store(
        group_near_duplicates(docs, method)
        .dropna(subset="doc_id")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(is_representative, F.count("*").alias("rows"))
        .filter(~F.col("leads") | (F.col("rows") > 1))
    )

    def join_docs(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["id"], how)

    unique_docs = join_docs(duplicate_ids.select("id"), "anti")
    tied_ids = duplicate_ids.filter("leads").select("id")
    return (
        unique_docs
        if tied_ids.isEmpty()
        else unique_docs.union(join_docs(tied_ids, "semi").dropDuplicates(["doc_id"]))
    )


def fingerprint_of(shingle_words: int, text: bytes) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def link_fingerprints(
    fingerprints: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Map each distinct fingerprint in ``node, fingerprint`` rows to its component's smallest node."""
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(F.min("node").alias("node"))
    )
    members, chains = _build_bounded_buckets(distinct_fingerprints, method)
    partitioned = repartition_without_coalescing(
        members, "bucket"
    ).sortWithinPartitions("bucket", "fingerprint")
    edges = partitioned.mapInArrow(
        partial(_link_buckets, method, np.array(chains, np.uint64)), EDGE_SCHEMA
    )
    return store(
        distinct_fingerprints.join(
            find_connected_components(edges), "node", "left"
        ).select("fingerprint", F.coalesce("parent", "node").alias("component_id"))
    )


def _build_bounded_buckets(
    fingerprints: DataFrame, method: SimHash
) -> tuple[DataFrame, list[list[int]]]:
    """Return fingerprint bucket assignments and the mask chains indexed by their ``chain`` column.

    Each level has one ring per chain of the previous level; ``path`` indexes chains within a level.
    """
    completed_levels, chains = [], []
    pending_members, key_masks = fingerprints.withColumn("path", F.lit(0)), [0]
    while True:
        level_chains = [
            chain
            for mask in key_masks
            for chain in _build_mask_chains(mask, method.segments)
        ]
        key_masks = [chain[method.budgets.count(0) - 1] for chain in level_chains]
        masks_col = F.lit(np.array(key_masks, np.uint64).view(np.int64))
        first_path = F.col("path") * method.segments
        key_bits = F.col("fingerprint").bitwiseAND(masks_col[F.col("path")])
        members = (
            pending_members.select("node", "fingerprint", "path")
            .withColumn(
                "path",
                F.explode(F.sequence(first_path, first_path + method.segments - 1)),
            )
            .withColumn("chain", F.col("path") + len(chains))
            .withColumn("bucket", F.xxhash64("chain", key_bits))
        )
        chains += level_chains
        if 64 - max(mask.bit_count() for mask in key_masks) < method.segments:
            break
        bucket_sizes = members.groupBy("bucket").count()
        oversized_buckets = store(
            bucket_sizes.filter(F.col("count") > method.max_bucket).select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        completed_levels.append(members.join(oversized_buckets, "bucket", "left_anti"))
        pending_members = store(members.join(oversized_buckets, "bucket", "left_semi"))
    return union_all([*completed_levels, members]).drop("path"), chains


def _build_mask_chains(key_mask: int, num_segments: int) -> list[list[int]]:
    """Return cumulative masks for each starting segment in a ring of the bits outside ``key_mask``."""
    free_bits = [1 << bit for bit in range(64) if not key_mask >> bit & 1]
    boundaries = [
        len(free_bits) * segment // num_segments for segment in range(num_segments + 1)
    ]
    ring = [
        sum(free_bits[start:end]) | key_mask
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return [
        list(accumulate(ring[start:] + ring[:start], or_))
        for start in range(num_segments)
    ]


def _link_buckets(
    method: SimHash, chains: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield star edges that preserve the connectivity of each bucket's near-duplicate pairs."""
    prefix_checks = [
        (prefix_idx, threshold)
        for prefix_idx, threshold in enumerate(method.budgets[:-1])
        if threshold
    ]
    for batch in rebatch_by_group(batches, "bucket", MEMBER_BATCH_SIZE):
        buckets, chain_ids, nodes = (
            batch[name].to_numpy() for name in ("bucket", "chain", "node")
        )
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        left_idx, pairs = np.arange(len(buckets)), []
        for offset in count(1):
            left_idx = left_idx[left_idx + offset < len(buckets)]
            left_idx = left_idx[buckets[left_idx] == buckets[left_idx + offset]]
            candidates = left_idx
            diff_bits = fingerprints[left_idx] ^ fingerprints[left_idx + offset]
            for prefix_idx, threshold in prefix_checks:
                within_threshold = (
                    np.bitwise_count(
                        diff_bits & chains[chain_ids[candidates], prefix_idx]
                    )
                    <= threshold
                )
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            matches = candidates[np.bitwise_count(diff_bits) <= method.max_distance]
            pairs.append(np.stack([nodes[matches], nodes[matches + offset]]))
            if not len(left_idx):
                break
        yield to_star_edges(*np.concatenate(pairs, axis=1))
