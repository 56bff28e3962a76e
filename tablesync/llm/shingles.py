"""Build sets of word n-grams (shingles) from texts and compute their exact Jaccard similarities."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablesync.llm.arrays import lengths_to_segment_ids
from tablesync.llm.words import split_words, window_hashes

_SHINGLES_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes.

    A non-empty text with fewer than ``width`` words is treated as a single shingle.
    """
    words = split_words(texts)
    hashes = words.hashes()
    starts = np.flatnonzero(words.begins_window(width))
    shingles = window_hashes(hashes, starts, width)
    for row, (start, stop) in enumerate(
        pairwise(np.searchsorted(starts, words.offsets))
    ):
        if 0 < words.counts[row] < width:
            yield window_hashes(hashes, words.offsets[row : row + 1], words.counts[row])
        else:
            sorted_hashes = np.sort(shingles[start:stop])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def jaccard_similarities(
    sets: list[np.ndarray], left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Compute Jaccard similarities between different sets using set-by-shingle matrix products."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    sort_order = np.argsort(shingles)
    equals_next = np.append(np.diff(shingles[sort_order]) == 0, False)
    equals_prev = np.roll(equals_next, 1)
    # Shingles unique to one set contribute to no intersection, so they get no matrix column.
    set_ids = lengths_to_segment_ids(sizes)[sort_order][equals_next | equals_prev]
    columns = np.cumsum(equals_next & ~equals_prev)[equals_next | equals_prev] - 1

    intersection_sizes = np.zeros((len(left_ids), len(right_ids)))
    for start_col in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        entries = slice(
            *np.searchsorted(columns, [start_col, start_col + _SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sets), columns[entries][-1] + 1 - start_col), np.float32
        )
        incidence[set_ids[entries], columns[entries] - start_col] = 1
        intersection_sizes += incidence[left_ids] @ incidence[right_ids].T
    return intersection_sizes / (
        sizes[left_ids, None] + sizes[right_ids] - intersection_sizes
    )
