"""Split a batch of texts into paragraphs and windows, and compute their fingerprints and MinHash LSH buckets."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from spokewise.llm.words import Words, split_words

# The units (word ranges) of one text, stored as parallel arrays with one element per unit.
UNIT_FIELDS = "fingerprint: array<long>, start: array<int>, end: array<int>"
SKETCH_SCHEMA = f"paragraphs struct<{UNIT_FIELDS}, buckets: array<array<long>>>, windows struct<{UNIT_FIELDS}, word: array<int>>"
EXTENSION_SCHEMA = f"extensions struct<{UNIT_FIELDS}, is_settled: array<boolean>>"

# Base of the polynomial rolling hash. It is odd, so it is invertible modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Banding:
    """LSH banding of a ``bands`` x ``rows`` MinHash signature. Two paragraphs collide if any band matches in full."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the collision probability for two paragraphs with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(
        self, shingle_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return one row of band hashes for each ``[start, stop)`` range of the 64-bit shingle hashes."""
        values = np.pad((shingle_hashes >> 32).astype(np.uint32), (0, 1))
        ranges = np.column_stack([starts, stops]).ravel()
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), (len(starts), 1))
        for hash_idx in range(self.bands * self.rows):
            multiplier, increment = divmod(xxh64_intdigest(b"", hash_idx), 1 << 32)
            min_hashes = np.minimum.reduceat(
                values * (multiplier | 1) + increment, ranges
            )[0::2]
            band = hash_idx // self.rows
            buckets[:, band] = buckets[:, band] * HASH_BASE + min_hashes
        return buckets.view(np.int64)


@dataclass(frozen=True)
class MinHashSketcher:
    """Extracts each text's units: paragraphs of at least ``min_words`` words, and selected windows of that length.

    Adjacent shorter paragraphs are merged until they reach ``min_words`` and are then treated as one paragraph. A
    merged paragraph starts at every line break that is at least ``stride`` words after the start of the previous one.

    Windows are selected by winnowing: of every ``passage_words - min_words + 1`` consecutive windows, the one with
    the minimum hash is kept. Texts that share a passage of ``passage_words`` words therefore share a window,
    regardless of paragraph boundaries.
    """

    banding: Banding
    shingle_words: int
    min_words: int
    passage_words: int
    stride: int

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the ``SKETCH_SCHEMA`` columns for a batch of texts."""
        words = split_words(texts)
        hasher = _RollingHash(words)
        starts, stops = self._paragraphs(words)
        buckets = self.banding.buckets(
            hasher.of_every(self.shingle_words), starts, stops - self.shingle_words + 1
        )
        paragraph_buckets = pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), self.banding.bands
        )
        window_starts = self._windows(words, hasher.of_every(self.min_words))
        word_offsets = (
            window_starts
            - words.bounds[
                np.searchsorted(words.bounds, window_starts, side="right") - 1
            ]
        )
        return [
            _build_units(words, hasher, starts, stops, buckets=paragraph_buckets),
            _build_units(
                words,
                hasher,
                window_starts,
                window_starts + self.min_words,
                word=word_offsets,
            ),
        ]

    @property
    def reach(self) -> int:
        """Maximum number of words a duplicate passage can extend before its first shared window or after its last."""
        return self.passage_words - self.min_words

    def extensions(
        self, texts: pa.Array, windows: pa.ListArray, *sort_keys: pa.Array
    ) -> list[pa.Array]:
        """Compute the ``EXTENSION_SCHEMA`` column by extending each window by 1 to ``reach`` words on either side.

        Each window is given as its first word's index and the number of steps to skip on the left and on the right.

        An extension is a confirmed duplicate (``is_settled``) if it also occurs in a text of this batch that sorts
        earlier by the integer ``sort_keys``. It can never be a first occurrence, so it is omitted when the next
        longer extension is also confirmed.
        """
        words = split_words(texts)
        text_idx = np.repeat(
            np.arange(len(windows)), windows.value_lengths().to_numpy()
        )[:, None]
        word_offset, skip_left, skip_right = (
            values.to_numpy()[:, None] for values in windows.flatten().flatten()
        )
        steps = np.arange(-self.reach, self.reach + 1)
        starts, stops = word_offset + np.minimum(
            steps, 0
        ), word_offset + self.min_words + np.maximum(steps, 0)
        valid = (
            ((steps < -skip_left) | (steps > skip_right))
            & (starts >= 0)
            & (stops <= words.counts[text_idx])
        )
        starts, stops = (
            offsets + words.bounds[text_idx] for offsets in (starts, stops)
        )

        hasher, confirmed = _RollingHash(words), np.zeros_like(valid)
        ranks = np.unique(np.column_stack(sort_keys), axis=0, return_inverse=True)[
            1
        ].ravel()
        ranks = np.broadcast_to(ranks[text_idx], valid.shape)
        confirmed[valid] = _has_lower_rank_duplicate(
            hasher.of(starts[valid], stops[valid]), ranks[valid]
        )
        next_confirmed = np.pad(confirmed, ((0, 0), (1, 1)))[
            :, steps + np.sign(steps) + self.reach + 1
        ]
        starts, stops, confirmed = (
            values[valid & ~(confirmed & next_confirmed)]
            for values in (starts, stops, confirmed)
        )
        order = np.argsort(starts)
        return [
            _build_units(
                words, hasher, starts[order], stops[order], is_settled=confirmed[order]
            )
        ]

    def _paragraphs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        breaks = np.unique(
            np.append(
                0,
                np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
            )
        )
        long_idx = np.flatnonzero(np.diff(breaks) >= self.min_words)
        # Consecutive boundaries enclose either one long paragraph or a run of short paragraphs from the same text.
        boundaries = np.unique(
            np.concatenate(
                [long_idx, long_idx + 1, np.searchsorted(breaks, words.bounds)]
            )
        ).tolist()
        breaks = breaks.tolist()
        units = [
            unit
            for low, high in pairwise(boundaries)
            for unit in self._joined(breaks[low : high + 1])
        ]
        return tuple(np.array(units, np.int64).reshape(-1, 2).T)

    def _joined(self, breaks: list[int]) -> Iterator[tuple[int, int]]:
        """Yield break-aligned ranges of at least ``min_words``. They cover every word unless the input is too short."""
        last_idx = bisect_right(breaks, breaks[-1] - self.min_words) - 1
        start_idx = 0
        while start_idx < last_idx:
            stop = breaks[bisect_left(breaks, breaks[start_idx] + self.min_words)]
            yield breaks[start_idx], stop
            start_idx = bisect_left(breaks, min(breaks[start_idx] + self.stride, stop))
        if last_idx >= 0:
            yield breaks[last_idx], breaks[-1]

    def _windows(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the winnowed window starts, plus each text's first and last so exact copies are removed in full."""
        text_idx = words.owners()
        winnow_size = self.passage_words - self.min_words + 1
        min_idx = _sliding_argmin(hashes, winnow_size)
        selected = np.zeros(len(hashes), bool)
        selected[
            min_idx[text_idx[: len(min_idx)] == text_idx[self.passage_words - 1 :]]
        ] = True

        # In a run of one repeated word, all window hashes tie. One window per winnowing range gives the same coverage.
        ties = (
            np.flatnonzero(selected[1:] & selected[:-1] & (hashes[1:] == hashes[:-1]))
            + 1
        )
        selected[ties] = (ties - words.bounds[text_idx[ties]]) % min(
            winnow_size, self.min_words
        ) == 0

        has_window = words.counts >= self.min_words
        selected[words.bounds[:-1][has_window]] = selected[
            words.bounds[1:][has_window] - self.min_words
        ] = True
        return np.flatnonzero(selected)


class _RollingHash:
    """Position-independent polynomial hash of any word range, computed from prefix sums."""

    def __init__(self, words: Words):
        word_hashes = np.fromiter(
            map(xxh64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )[words.ids]
        powers = np.cumprod(np.full(len(word_hashes), HASH_BASE, np.uint64))
        self._sums = np.pad(np.cumsum(word_hashes * powers), (1, 0))
        self._inverse_powers = np.cumprod(
            np.full(len(word_hashes), pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]

    def of_every(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverse_powers[: len(sums)]


def _build_units(
    words: Words,
    hasher: _RollingHash,
    starts: np.ndarray,
    stops: np.ndarray,
    **extra_fields: pa.Array,
) -> pa.StructArray:
    """Build each text's ``UNIT_FIELDS`` struct from word ranges. ``starts`` must be in ascending order."""
    char_starts, char_ends = words.character_spans(starts, stops)
    fields = {
        "fingerprint": hasher.of(starts, stops).view(np.int64),
        "start": char_starts,
        "end": char_ends,
        **extra_fields,
    }
    text_offsets = np.searchsorted(starts, words.bounds)
    list_arrays = [
        pa.ListArray.from_arrays(text_offsets, values) for values in fields.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(fields))


def _has_lower_rank_duplicate(
    fingerprints: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return a mask of the fingerprints that also occur with a lower rank."""
    _, first_idx, group_idx = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    min_ranks = ranks[first_idx]
    np.minimum.at(min_ranks, group_idx, ranks)
    return ranks > min_ranks[group_idx]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values."""
    indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return indices
