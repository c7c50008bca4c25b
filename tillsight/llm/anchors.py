"""Compute anchors: minimizer hashes shared by identical word windows anywhere in a corpus.

A window's anchor is the minimum hash of its shorter n-grams (see Roberts et al., 2004). Adjacent
windows usually share an anchor, so a text has far fewer anchor runs than words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

RUNS_SCHEMA = "array<struct<anchor:long,first:int,end:int,recurs:boolean>>"

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15).view(np.int64)


def anchor_runs(
    window: int, anchor_words: int, longest_run: int, texts: pa.Array
) -> pa.ListArray:
    """Return the runs of consecutive windows that share an anchor in each text.

    Runs are half-open intervals and are also split at every multiple of ``longest_run``. The
    ``recurs`` flag marks anchors that occur more than once in the same text. Null texts and texts
    with fewer than ``window`` words have no runs. Results do not depend on other texts in the batch.
    """
    word_hashes, word_counts = _hash_words(texts)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
    remaining_words = np.repeat(word_counts.cumsum(), word_counts) - np.arange(
        len(word_hashes)
    )

    ngram_hashes = word_hashes.copy()
    for shift in range(1, anchor_words):
        ngram_hashes *= _HASH_BASE
        ngram_hashes[:-shift] += word_hashes[shift:]
    minimizers, span = ngram_hashes.copy(), 1
    while step := min(span, window - anchor_words + 1 - span):
        minimizers[:-step], span = (
            np.minimum(minimizers[:-step], minimizers[step:]),
            span + step,
        )

    positions = np.repeat(word_counts, word_counts) - remaining_words.astype(np.int32)
    is_run_start = positions % longest_run == 0
    is_run_start[1:] |= minimizers[1:] != minimizers[:-1]
    run_starts = np.flatnonzero(is_run_start & (remaining_words >= window))
    run_lengths = np.minimum(
        np.diff(run_starts, append=len(word_hashes)),
        remaining_words[run_starts] - window + 1,
    )

    sorted_keys = np.sort(
        (ngram_hashes + text_indices)[remaining_words >= anchor_words]
    )
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    runs = pa.record_batch(
        {
            "anchor": minimizers[run_starts],
            "first": pa.array(positions[run_starts], pa.int32()),
            "end": pa.array(positions[run_starts] + run_lengths, pa.int32()),
            "recurs": pc.is_in(
                pa.array(minimizers[run_starts] + text_indices[run_starts]),
                duplicate_keys,
            ),
        }
    )
    offsets = text_indices[run_starts].searchsorted(np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), runs.to_struct_array()
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in input order and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = words.value_lengths().fill_null(0).to_numpy()
    return vocab_hashes.view(np.int64).take(encoded.indices.to_numpy()), word_counts
