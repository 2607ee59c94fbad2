"""Encode full texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
from tokenizers import Tokenizer

from farefence.llm.tasks import chunk_by_size

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

_CHUNK_BYTES = 2**17
_LATIN_LETTERS = [
    c for c in map(chr, range(0x250)) if unicodedata.category(c) in ("Lu", "Ll")
]
_PROBE_TEXT = "It's  Über-size,\tsee.. a.b\x0bc\x0cd\r\n\n 12,5 naïve ß. ×. 中文 (x), A"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TextEncoder:
    """Encodes each UTF-8 text as token ids, without special tokens, and appends ``end_id``.

    The tokenizer definition is serialized with the encoder, so executors do not need the file.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        """Load a tokenizer's JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def __call__(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        tokenizer = _load_tokenizer(self.definition)
        eos = self.end_id.to_bytes(ID_BYTES, "little")
        for chunk in chunk_by_size(texts, len, _CHUNK_BYTES):
            yield from (ids.tobytes() + eos for ids in tokenizer.encode(chunk))


class _CachingTokenizer:
    """Caches token ids per word and calls the tokenizer only on a cache miss.

    This is exact for tokenizers that drop whitespace and split letters from punctuation, as they
    encode each word independently. Others are detected with a probe text and encode full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._memory = _WordCache()
        self._spelling = {
            ord(c): s[0] for c in _LATIN_LETTERS if len(s := self._spell(c)) == 1
        }
        self._is_plain = frozenset(map(chr, self._spelling)).issuperset
        self._is_wordwise = self._by_word([_PROBE_TEXT.encode()])[
            0
        ].tolist() == self._whole(_PROBE_TEXT)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self._is_wordwise:
            return self._by_word(texts)
        return [
            np.array(self._whole(text.decode(errors="replace")), ID_TYPE)
            for text in texts
        ]

    def _by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        content = b" ".join([b"", *texts, b" " * _WordCache.KEY_BYTES])
        starts, ends = _find_word_boundaries(np.frombuffer(content, np.uint8))
        ids, offsets = self._memory.look_up(content, starts, ends, self._word)
        text_ends = np.cumsum([len(text) + 1 for text in texts[:-1]])
        return np.split(ids, offsets[starts.searchsorted(text_ends)])

    def _word(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if self._is_plain(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self._whole(text)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, letter: str) -> list[str]:
        """Normalize and pre-tokenize a letter into the input for the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            [part for part, _ in splitter.pre_tokenize_str(letter)]
            if splitter
            else [letter]
        )


def _find_word_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets. Common punctuation after a letter starts a new word."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    lowered = data | 0x20
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    is_letter[1:] |= (data[:-1] == 0xC3) & (
        lowered[1:] != 0xB7
    )  # U+00C0-00FF except 00D7, 00F7
    is_punctuation = (data >= ord("!")) & (data <= ord("/")) & (data != ord("'"))
    is_punctuation_boundary = is_letter[:-1] & is_punctuation[1:]
    is_start = (is_space[:-1] & ~is_space[1:]) | is_punctuation_boundary
    is_end = (~is_space[:-1] & is_space[1:]) | is_punctuation_boundary
    return np.flatnonzero(is_start) + 1, np.flatnonzero(is_end) + 1


class _WordCache:
    """A direct-mapped cache of token ids per word, using fixed-size arrays for vectorized lookups.

    Each word hashes to one slot, which stores its bytes and the range of its ids in a shared pool.
    """

    KEY_BYTES = 24
    _SLOT_BITS = 21
    _POOL_IDS = 2**23
    _MIX = (
        np.random.default_rng(0).integers(2**64, size=KEY_BYTES // 8, dtype=np.uint64)
        | 1
    )
    # Masks, indexed by word length, that pad a key with 0xFF, which never occurs in UTF-8.
    _PADDING = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
        np.uint64
    )

    def __init__(self) -> None:
        self._forget()

    def look_up(
        self, content: bytes, starts: np.ndarray, ends: np.ndarray, encode: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets, encoding any cache misses."""
        if self._used > self._POOL_IDS:
            self._forget()
        lengths = np.minimum(ends - starts, self.KEY_BYTES)
        windows = np.ndarray(
            len(content) - self.KEY_BYTES, f"V{self.KEY_BYTES}", content, 0, 1
        )
        keys = windows[starts].view(np.uint64).reshape(-1, 3) | self._PADDING.take(
            lengths, axis=0
        )
        slots = ((keys ^ keys >> 29) @ self._MIX >> 64 - self._SLOT_BITS).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        mismatch = entries[:, :3] != keys
        is_long = lengths == self.KEY_BYTES
        misses = np.flatnonzero(
            mismatch[:, 0] | mismatch[:, 1] | mismatch[:, 2] | is_long
        )

        words = [
            content[span]
            for span in map(slice, starts[misses].tolist(), ends[misses].tolist())
        ]
        entries[misses] = np.column_stack([keys[misses], self._add(words, encode)])
        self._slots[slots[misses]] = entries[misses]

        pool_starts = (entries[:, 3] >> 32).view(np.int64)
        counts = entries[:, 3].astype(np.uint32)
        offsets = np.append(0, np.cumsum(counts, dtype=np.int64))
        pool_indices = np.repeat(pool_starts - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        return self._pool[pool_indices], offsets

    def _add(self, words: list[bytes], encode: Callable) -> np.ndarray:
        """Append the words' ids to the pool and return each (start, count) packed into a uint64."""
        ranges, ids = {}, []
        for word in dict.fromkeys(words):
            encoded = encode(word)
            ranges[word] = self._used + len(ids) << 32 | len(encoded)
            ids += encoded
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.pad(self._pool, (0, len(ids)))
        self._pool[start : self._used] = ids
        return np.fromiter(map(ranges.get, words), np.uint64, len(words))

    def _forget(self) -> None:
        self._slots = np.zeros((2**self._SLOT_BITS, 4), np.uint64)
        self._pool = np.zeros(self._POOL_IDS, ID_TYPE)
        self._used = 0


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _CachingTokenizer:
    return _CachingTokenizer(definition)
