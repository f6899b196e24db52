"""Split a batch of texts into dictionary-encoded words without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokewise.llm.batches import sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened into one sequence.

    ``data`` holds the concatenated bytes. Each text starts at its offset in ``origins`` and is followed by a newline.
    Word ``w`` spans ``data[starts[w]:ends[w]]`` and has the value ``vocabulary[ids[w]]``. Text ``t`` contains the
    words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def character_spans(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word index ranges to start and end code point offsets within their texts."""
        text_offsets = self.origins[
            np.searchsorted(self.bounds, start_indices, side="right") - 1
        ]
        byte_offsets = np.stack(
            [text_offsets, self.starts[start_indices], self.ends[stop_indices - 1]]
        )
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
) -> Words:
    """Split texts on ASCII ``separators``, which must include the newline. ``fold_case`` lowercases A-Z only."""
    data, text_offsets = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    word_bytes = data.translate(
        bytes(range(256)).lower() if fold_case else None, separators
    )
    words = split_bytes(word_bytes, sizes_to_offsets(ends - starts)).dictionary_encode()
    ids = words.indices.to_numpy()
    bounds = np.searchsorted(starts, text_offsets)
    return Words(
        np.frombuffer(data, np.uint8),
        text_offsets,
        starts,
        ends,
        ids,
        words.dictionary,
        bounds,
    )


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a binary array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
