"""An FM-index over the word IDs of one shard. All methods are vectorized over batches of queries."""

import numpy as np

from spokewise.llm.batches import sizes_to_offsets

SAMPLE_STEP = 16


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & lower_mask
        )


class WaveletTree:
    """A symbol sequence in wavelet matrix layout: one bit vector per level, with all left children first."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            is_right = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(positions)
        for _, level in self._levels:
            is_right = level[positions]
            symbols = symbols * 2 + is_right
            positions = self._descend(level, positions, is_right)
        return symbols

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        bounds = np.stack([np.zeros_like(positions), positions])
        for shift, level in self._levels:
            bounds = self._descend(level, bounds, symbols & (1 << shift) != 0)
        return bounds[1] - bounds[0]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        n_ones = level.rank(positions)
        return np.where(is_right, level.n_zeros + n_ones, positions - n_ones)


class FMIndex:
    """A phrase index over positive symbols, backed by a Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._first_rows = sizes_to_offsets(np.bincount(symbols))
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start offset of every match. Each phrase is a zero-padded row of symbols."""
        phrase_ids, low, high = self._search_backward(phrases)
        counts = high - low
        rows = np.repeat(low - sizes_to_offsets(counts)[:-1], counts) + np.arange(
            counts.sum()
        )
        return np.repeat(phrase_ids, counts), self._locate(rows)

    def _search_backward(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and the suffix array range of each."""
        phrase_ids = np.arange(len(phrases))
        low, high = np.zeros_like(phrase_ids), np.full_like(
            phrase_ids, self._first_rows[-1]
        )
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[phrase_ids, column]
            low, high = (
                np.where(symbols > 0, self._step_back(symbols, rows), rows)
                for rows in (low, high)
            )
            has_match = low < high
            phrase_ids, low, high = (
                phrase_ids[has_match],
                low[has_match],
                high[has_match],
            )
        return phrase_ids, low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to start offsets by following the LF mapping to a sampled row."""
        starts = np.zeros_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled[rows]
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            rows = self._step_back(self._preceding[rows], rows)
        return starts

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._first_rows[symbols] + self._preceding.rank(symbols, rows)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end with a unique zero sentinel."""
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // symbol_bits
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: len(symbols[shift:])] |= symbols[shift:]

    suffix_array, ranks, tied_rows = (np.arange(len(symbols)) for _ in range(3))
    while len(tied_rows):
        order = np.argsort(keys)
        keys = keys[order]
        suffixes = suffix_array[tied_rows][order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        group_ranks = np.maximum.accumulate(tied_rows * is_group_start)
        suffix_array[tied_rows], ranks[suffixes] = suffixes, group_ranks
        ties = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        tied_rows = tied_rows[ties]
        keys = group_ranks[ties] * len(symbols) + ranks[suffixes[ties] + prefix_length]
        prefix_length *= 2
    return suffix_array
