"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each 64-bit word has a 4-bit selector that specifies how many equal-width codes fill its 60-bit
payload. Small codes pack best, so ids are dictionary-encoded by frequency rank. Ids too rare for
the dictionary share an escape code and are stored separately, so they do not increase the bit width.

Every block of ``BLOCK_IDS`` ids starts a new word. Block offsets allow random access to any range,
and both encoding and decoding are vectorized across blocks.
"""

from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa

BLOCK_IDS = 1024

# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_PAYLOAD_BITS = 60
# Keeps every code, including the escape code, within 15 bits so that four always fit in a word.
_MAX_DICTIONARY_SIZE = 2**15 - 1


@dataclass(frozen=True)
class PackedIds:
    """A Simple-8b encoded sequence of unsigned 32-bit ids."""

    length: int
    escape_code: int
    words: np.ndarray
    block_words: np.ndarray
    block_escapes: np.ndarray
    ids_by_code: np.ndarray
    escaped_ids: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray) -> Self:
        """Encode the ids, greedily packing as many as fit into each word."""
        codes, ids_by_code, escape_code = _rank_codes(ids)
        selectors = _densest_selectors(codes)
        starts = _word_starts(selectors)
        escape_positions = np.flatnonzero(codes == escape_code)
        block_boundaries = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
        return cls(
            len(ids),
            escape_code,
            _pack(codes, starts, selectors[starts]),
            np.searchsorted(starts, block_boundaries),
            np.searchsorted(escape_positions, block_boundaries),
            ids_by_code,
            ids[escape_positions],
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
        stop = self.length if stop is None else stop
        if not 0 <= start <= stop <= self.length:
            raise IndexError(f"{start}:{stop} is not a range of {self.length} ids")
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        codes = _unpack(
            self.words[self.block_words[start_block] : self.block_words[stop_block]]
        )
        ids = self.ids_by_code[codes]
        escaped = self.escaped_ids[
            self.block_escapes[start_block] : self.block_escapes[stop_block]
        ]
        ids[codes == self.escape_code] = escaped
        return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]

    def to_bytes(self) -> bytes:
        """Serialize the length, escape code and five array sizes, followed by the arrays.

        All values are little-endian. The header and words are 64-bit; everything else is 32-bit.
        """
        tables = [getattr(self, field.name) for field in fields(self)[3:]]
        header = [self.length, self.escape_code, len(self.words), *map(len, tables)]
        uint64_parts = (np.asarray(part, "<u8") for part in (header, self.words))
        return b"".join([*uint64_parts, *(table.astype("<u4") for table in tables)])

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> Self:
        """Deserialize the output of ``to_bytes``."""
        length, escape_code, word_count, *sizes = np.frombuffer(
            content, "<u8", 7
        ).tolist()
        words = np.frombuffer(content, "<u8", word_count, offset=7 * 8)
        tables = np.frombuffer(content, "<u4", sum(sizes), offset=(7 + word_count) * 8)
        return cls(length, escape_code, words, *np.split(tables, np.cumsum(sizes)[:-1]))


def _rank_codes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each id's frequency-rank code, the code-to-id table, and the escape code."""
    encoded = pa.array(ids, pa.uint32()).dictionary_encode()
    distinct_ids = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    counts = np.bincount(indices, minlength=len(distinct_ids))
    ranked = np.lexsort((distinct_ids, -counts))
    frequent = ranked[counts[ranked] > 1][:_MAX_DICTIONARY_SIZE]
    code_lookup = np.full(len(distinct_ids), len(frequent), np.uint16)
    code_lookup[frequent] = np.arange(len(frequent))
    return (
        code_lookup[indices],
        np.append(distinct_ids[frequent], np.uint32(0)),
        len(frequent),
    )


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """For each position, find the selector that packs the most codes into a word starting there."""
    num_blocks = -(-len(codes) // BLOCK_IDS)
    # Pad the last block with a sentinel that fits no selector, so no word runs past the end.
    sentinel = _MAX_DICTIONARY_SIZE + 1
    padded = np.pad(
        codes, (0, num_blocks * BLOCK_IDS - len(codes)), constant_values=sentinel
    )
    window_max = padded.reshape(num_blocks, BLOCK_IDS)
    window_size = 1
    selectors = np.full(window_max.shape, len(COUNTS), np.uint8)
    # If a selector fits, so does every selector with fewer, wider codes.
    for count, width in zip(COUNTS[::-1], WIDTHS[::-1], strict=True):
        if step := count - window_size:
            window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
            window_size = count
        selectors[:, : window_max.shape[1]] -= window_max < min(2**width, sentinel)
    return selectors.ravel()[: len(codes)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return each word's start position, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _pack(codes: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, width in enumerate(WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector] if width and len(word_indices) else 0):
            payload |= codes[positions + slot].astype(np.uint64) << slot * width
        words[word_indices] |= payload
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    codes = np.zeros(counts.sum(), np.uint16)
    for selector, width in enumerate(WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector] if width and len(word_indices) else 0):
            codes[positions + slot] = payload >> slot * width & 2**width - 1
    return codes
