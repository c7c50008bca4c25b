"""Test the FM-index and wavelet tree against brute-force counts."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.llm.fm_index import FMIndex, WaveletTree

PASSAGES = st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=5)


def concat_passages(passages):
    return np.array([symbol for passage in passages for symbol in [*passage, 0]])


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_rank_matches_prefix_counts(sequence):
    tree = WaveletTree(np.array(sequence))
    symbols, positions = np.indices((max(sequence) + 1, len(sequence) + 1)).reshape(
        2, -1
    )
    expected = [
        sequence[:position].count(symbol)
        for symbol, position in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions).tolist() == expected


def test_wavelet_tree_size_is_close_to_entropy():
    sequence = np.random.default_rng(1).zipf(1.5, 100_000) % 30_000
    probabilities = np.unique(sequence, return_counts=True)[1] / len(sequence)
    bits_per_symbol = sum(
        64 * len(level.words) for level in WaveletTree(sequence).levels
    ) / len(sequence)
    assert (
        bits_per_symbol
        < -(probabilities @ np.log2(probabilities)) + 1
        < np.log2(30_000) / 2
    )


@settings(deadline=None, max_examples=300)
@given(PASSAGES, PASSAGES, st.integers(1, 9), st.integers(1, 3))
def test_matching_statistics_match_brute_force(
    indexed_passages, query_passages, depth, min_occurrences
):
    text, query = concat_passages([*indexed_passages, [3]]), concat_passages(
        [*query_passages, *indexed_passages]
    )
    lengths, rows = FMIndex(text, depth).matching_statistics(query, min_occurrences)
    text, query = text.tolist(), query.tolist()

    def is_match(pattern):
        count = sum(
            text[pos : pos + len(pattern)] == pattern for pos in range(len(text))
        )
        return 0 not in pattern and count >= min_occurrences

    first_rows = {}
    for pos, (length, row) in enumerate(zip(lengths, rows)):
        match_lengths = [
            size for size in range(1, depth + 1) if is_match(query[pos : pos + size])
        ]
        assert length == max(match_lengths, default=0)
        if length:
            assert first_rows.setdefault(tuple(query[pos : pos + length]), row) == row
    assert len({(len(match), row) for match, row in first_rows.items()}) == len(
        first_rows
    )
