"""Word shingling, MinHash LSH banding and exact Jaccard checks for one text or one small tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self

import numpy as np
from xxhash import xxh3_64_digest, xxh3_64_intdigest

# Process matrices in chunks of this many columns to bound memory for long paragraphs.
_COLUMNS = 4096


@dataclass(frozen=True)
class Similarity:
    """Duplicate detection thresholds and LSH banding parameters.

    Paragraphs of at least ``min_words`` words are duplicates if the Jaccard similarity of their
    word shingles is at least ``threshold``. A run of ``passage_words`` words is a duplicate if it
    is repeated verbatim, regardless of paragraph boundaries.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    band_rows: int = 4
    min_words: int = 25
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        if not 0 < self.shingle_words <= min(self.min_words, self.passage_words):
            raise ValueError("Paragraphs and passages must hold at least one shingle")

    @property
    def bands(self) -> int:
        """The minimum number of bands that achieves ``recall`` for pairs at the threshold."""
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(self.threshold**self.band_rows))
        )


class Words(NamedTuple):
    """The hashes and byte ranges of a text's words, with ASCII letters lowercased."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Split a text on ASCII whitespace."""
        codes = np.frombuffer(b" %b " % text, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
        hashes = np.frombuffer(
            b"".join(map(xxh3_64_digest, text.lower().split())), np.uint64
        )
        return cls(hashes, bounds[::2], bounds[1::2])

    def shingles(self, length: int) -> np.ndarray:
        """Hash each sliding window of ``length`` words."""
        if len(self.hashes) < length:
            return self.hashes[:0]
        return np.correlate(self.hashes, _hash_multipliers(length))

    def digest(self, start: int, stop: int, seed: int) -> int:
        """Hash the words in the range ``[start, stop)``."""
        return xxh3_64_intdigest(self.hashes[start:stop], seed)


def paragraphs(text: bytes, words: Words, min_words: int) -> Iterator[tuple[int, int]]:
    """Yield the word index range of each line with at least ``min_words`` words."""
    newlines = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
    bounds = [0, *words.starts.searchsorted(newlines).tolist(), len(words.starts)]
    return (
        (a, b) for a, b in zip(bounds, bounds[1:], strict=False) if b - a >= min_words
    )


def band_keys(shingles: np.ndarray, num_bands: int, band_rows: int) -> np.ndarray:
    """Compute a paragraph's MinHash signature and return one LSH key per band."""
    permutations = _hash_multipliers(num_bands * band_rows)[:, None]
    signature = (permutations * shingles[:_COLUMNS]).min(axis=1)
    for start in range(_COLUMNS, len(shingles), _COLUMNS):
        min_hashes = (permutations * shingles[start : start + _COLUMNS]).min(axis=1)
        signature = np.minimum(signature, min_hashes)
    return signature.reshape(num_bands, band_rows) @ _hash_multipliers(band_rows)


def stretches(
    words: Words, passage_words: int
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Return word ranges covering all windows of ``passage_words`` words, with a band key each.

    A window's key is the MinHash of its long shingles, so identical windows always collide.
    Adjacent windows usually share a key, in which case they are merged into one range.
    """
    if len(words.hashes) < passage_words:
        return [], words.hashes[:0]
    window_words = math.ceil(passage_words / 3)
    min_hashes = words.shingles(window_words)
    window_shingles = 1
    while step := min(window_shingles, passage_words - window_words):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_words = window_words + step
        window_shingles = window_shingles + step
    bounds = [
        0,
        *(np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1).tolist(),
        len(min_hashes),
    ]
    ranges = [
        (a, b + passage_words - 1) for a, b in zip(bounds, bounds[1:], strict=False)
    ]
    return ranges, min_hashes[bounds[:-1]]


def group_similar_sets(
    shingles: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Label each shingle set with the smallest set index in its connected component.

    Two sets are linked if their exact Jaccard similarity is at least ``threshold``. ``shingles``
    contains the concatenated sets and ``sizes`` their lengths.
    """
    num_sets = len(sizes)
    _, col_idx, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    set_idx = np.repeat(np.arange(num_sets), sizes)[is_shared[col_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[col_idx[is_shared[col_idx]]]
    overlap = np.zeros((num_sets, num_sets))
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _COLUMNS):
        incidence = np.zeros((num_sets, min(num_shared - start, _COLUMNS)), np.float32)
        in_chunk = col_idx // _COLUMNS == start // _COLUMNS
        incidence[set_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, sizes)
    is_linked = overlap / (sizes[:, None] + sizes - overlap) >= threshold

    labels = np.arange(num_sets)
    while (
        (min_labels := np.where(is_linked, labels, num_sets).min(axis=1)) < labels
    ).any():
        labels = min_labels[min_labels]
    return labels


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    """Return odd 64-bit multipliers, each of which defines a permutation of the hash space."""
    return np.array(
        [xxh3_64_intdigest(b"%d" % n, count) | 1 for n in range(count)], np.uint64
    )
