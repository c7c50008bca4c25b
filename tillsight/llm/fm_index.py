"""A compressed FM-index over one shard, with vectorized search for batches of passages.

Based on Ferragina and Manzini (2000). The wavelet tree has the pointerless layout of Claude, Navarro
and Ordóñez (2015), and matching statistics follow Ohlebusch, Gog and Kügel (2010).
"""

import numpy as np


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.ones_through = np.cumsum(popcounts, dtype=np.int32)
        self.zeros = len(bits) - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        remaining_bits = self.words.take(word_indices)
        remaining_bits >>= np.bitwise_and(positions, 63, dtype=np.int64).view(np.uint64)
        return self.ones_through.take(word_indices) - np.bitwise_count(remaining_bits)


class WaveletTree:
    """Wavelet tree supporting rank queries over a sequence of small integers.

    The tree is shaped by a Shannon code: frequent symbols have short paths, and the levels together
    use less than H + 1 bits per symbol, where H is the entropy of the sequence.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        code_lengths = np.ceil(np.log2(len(symbols) / np.maximum(counts, 1)))
        self.depths = np.where(counts > 0, np.maximum(code_lengths, 1), 0).astype(
            np.int8
        )
        self.codes = _build_prefix_codes(self.depths)
        self.levels = []
        codes = self.codes[symbols]
        for level in range(self.depths.max()):
            codes = codes[: counts[self.depths > level].sum()]
            bits = (codes & (1 << level)) > 0
            self.levels.append(BitVector(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        alphabet = np.arange(len(counts))
        self.leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = self._descend(symbols, positions) - self.leaf_starts[symbols]
        return np.where(self.depths[symbols] > 0, ranks, 0)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        # Sort by descending code length so the queries still active at each level form a prefix.
        code_lengths = self.depths[symbols]
        order = np.argsort(-code_lengths, kind="stable")
        codes = self.codes[symbols[order]]
        ordered_positions = positions[order]
        active_counts = len(symbols) - np.cumsum(np.bincount(code_lengths))[:-1]
        for level, (bits, n_active) in enumerate(zip(self.levels, active_counts)):
            active_positions = ordered_positions[:n_active]
            ones = bits.rank(active_positions)
            active_positions -= ones
            active_positions += (codes[:n_active] >> level & 1) * (
                bits.zeros + ones - active_positions
            )
        result = np.empty_like(ordered_positions)
        result[order] = ordered_positions
        return result


class FMIndex:
    """Index for finding patterns of up to ``depth`` symbols without storing the original text.

    The text consists of positive integers, with a 0 terminating each passage. The occurrences of a
    pattern form a suffix array interval: a range of rows, with one row per sorted suffix.
    """

    def __init__(self, text: np.ndarray, depth: int):
        suffixes, self.shared = _sort_suffixes(text, depth)
        counts = np.bincount(text)
        self.depth = depth
        self.size = len(text)
        self.first_rows = np.cumsum(counts) - counts
        self.preceding = WaveletTree(text[suffixes - 1])
        self.wider_lows, self.wider_highs = _find_lcp_intervals(self.shared)

    def extend(
        self, symbols: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a symbol to each pattern and return the new intervals (backward search step)."""
        query_symbols = np.concatenate([symbols, symbols])
        rows = self.first_rows[query_symbols] + self.preceding.rank(
            query_symbols, np.concatenate([lows, highs])
        )
        return rows[: len(symbols)], rows[len(symbols) :]

    def matching_statistics(
        self, query: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first row of the longest match starting at each query position.

        A match occurs at least ``occurrences`` times in the text and has at most ``depth`` symbols.
        Matches with the same length and first row are identical. The query must use the text's
        layout and not exceed its largest symbol. All passages are scanned backwards in parallel.
        """
        lengths, rows = np.zeros((2, len(query)), np.int64)
        positions = np.flatnonzero(query == 0) - 1
        length = np.zeros_like(positions)
        low = np.zeros_like(positions)
        high = np.full_like(positions, self.size)
        while (active := query[positions] > 0).any():
            positions = positions[active]
            length = length[active]
            low = low[active]
            high = high[active]
            next_low, next_high = self.extend(query[positions], low, high)
            found = next_high - next_low >= occurrences
            should_advance = found | (length == 0)
            low = np.where(found, next_low, low)
            high = np.where(found, next_high, high)

            # If a match cannot be extended or exceeds depth, truncate it from the right by
            # widening to the enclosing LCP interval.
            boundary = np.where(self.shared[low] >= self.shared[high], low, high)
            should_widen = ~found | (self.shared[boundary] == self.depth)
            length = np.where(
                should_widen, self.shared[boundary], np.minimum(length + 1, self.depth)
            )
            low = np.where(should_widen, self.wider_lows[boundary], low)
            high = np.where(should_widen, self.wider_highs[boundary], high)

            lengths[positions], rows[positions] = length, low
            positions = positions - should_advance
        return lengths, rows


def _build_prefix_codes(code_lengths: np.ndarray) -> np.ndarray:
    """Build LSB-first prefix codes such that the codes ending at each level sort last in it."""
    codes = np.zeros(len(code_lengths), np.int32)
    prefixes = np.zeros(1, np.int32)
    for level in range(code_lengths.max()):
        leaf_symbols = np.flatnonzero(code_lengths == level + 1)
        prefixes = np.concatenate([prefixes, prefixes | (1 << level)])
        prefixes, codes[leaf_symbols] = np.split(
            prefixes, [len(prefixes) - len(leaf_symbols)]
        )
    return codes


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling, sorted on more than ``depth`` leading symbols.

    Also returns the longest common prefix (LCP) array of adjacent rows, capped at ``depth``.
    """
    size = len(text)
    ranks = [np.pad(text.astype(np.int32) + 1, (0, 2 * depth))]
    sorted_ranks, suffixes = _stable_sort(ranks[0][:size])
    for level in range(depth.bit_length()):
        # Shifting the current order back by `step` already sorts the suffixes by their second half.
        step = min(1 << level, size)
        in_bounds = suffixes >= step
        suffixes = np.concatenate(
            [np.arange(size - step, size), suffixes[in_bounds] - step]
        )
        second_halves = np.pad(sorted_ranks[in_bounds], (step, 0))
        first_halves, order = _stable_sort(ranks[-1].take(suffixes))
        suffixes = suffixes.take(order)
        second_halves = second_halves.take(order)
        is_new_rank = np.ones(size, bool)
        is_new_rank[1:] = first_halves[1:] != first_halves[:-1]
        is_new_rank[1:] |= second_halves[1:] != second_halves[:-1]
        sorted_ranks = np.cumsum(is_new_rank, dtype=np.int32)
        ranks.append(np.zeros_like(ranks[0]))
        ranks[-1][suffixes] = sorted_ranks

    lcp = np.zeros(size - 1, np.int64)
    for level in reversed(range(depth.bit_length())):
        is_equal = ranks[level].take(suffixes[:-1] + lcp) == ranks[level].take(
            suffixes[1:] + lcp
        )
        lcp += is_equal * (1 << level)
    return suffixes, np.pad(np.minimum(lcp, depth), 1).astype(np.min_scalar_type(depth))


def _stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 32-bit values and their original indices.

    Sorting packed (value, index) pairs is much faster than ``argsort``.
    """
    packed = np.left_shift(values, 32, dtype=np.int64)
    packed |= np.arange(len(values))
    packed.sort()
    return (packed >> 32).astype(np.int32), packed & 0xFFFFFFFF


def _find_lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of adjacent rows, return the interval of rows sharing their common prefix."""
    lows = np.zeros(len(lcp), np.int32)
    highs = np.full(len(lcp), len(lcp) - 1, np.int32)
    for length in range(1, int(lcp.max()) + 1):
        boundaries = np.flatnonzero(lcp == length)
        shorter_indices = np.flatnonzero(lcp < length)
        next_shorter = np.searchsorted(shorter_indices, boundaries)
        lows[boundaries], highs[boundaries] = (
            shorter_indices[next_shorter - 1],
            shorter_indices[next_shorter],
        )
    return lows, highs
