"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablesync.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_segment_ids

WHITESPACE = b" \t\n\v\f\r"


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


IS_WHITESPACE = build_byte_mask(WHITESPACE)
# UTF-8 continuation bytes, which never start a character.
IS_CONTINUATION = build_byte_mask(bytes(range(0x80, 0xC0)))


def concat_text_bytes(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in a prefix and suffix, and return the concatenated bytes and text offsets.

    Nulls are treated as empty strings.
    """
    prefix_scalar, suffix_scalar, empty = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(
        prefix_scalar, filled, suffix_scalar, empty
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy array of the byte strings between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets if len(offsets) else np.zeros(1, np.int64))]
    count = max(len(offsets) - 1, 0)
    return pa.Array.from_buffers(
        pa.large_binary(), count, [*buffers, pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order, dictionary-encoded with a per-batch vocabulary."""

    ids: np.ndarray
    distinct: pa.LargeBinaryArray
    offsets: np.ndarray
    first_bytes: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, word_starts: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(word_starts, text_offsets)
        relative_starts = word_starts - np.repeat(text_offsets[:-1], np.diff(offsets))
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(ids, encoded.dictionary, offsets, relative_starts)

    def __len__(self) -> int:
        return len(self.ids)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    def begins_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word window within their text."""
        return self.positions + width <= np.repeat(self.counts, self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        digest = xxhash.xxh3_64_intdigest
        hashes = [
            digest(word, seed) for word in self.distinct.to_numpy(zero_copy_only=False)
        ]
        return np.array(hashes, np.uint64)[self.ids]


def split_words(texts: pa.Array, is_separator: np.ndarray = IS_WHITESPACE) -> Words:
    """Split texts into maximal runs of non-separator bytes. Newline must be a separator."""
    data, text_offsets = concat_text_bytes(texts, suffix=b"\n")
    boundaries = np.flatnonzero(np.diff(is_separator.take(data), prepend=True))
    words = split_at_offsets(data, boundaries).take(np.arange(0, len(boundaries), 2))
    return Words.of(words, boundaries[::2], text_offsets)


def split_at_boundaries(texts: pa.Array, can_split: np.ndarray) -> Words:
    """Split texts losslessly between adjacent bytes ``a, b`` wherever ``can_split[a, b]`` is true."""
    data, text_offsets = concat_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(split_at_offsets(data, boundaries), boundaries[:-1], text_offsets)


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-word n-gram at each start index."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset:].take(starts)
    return mix64(hashes)
