"""Words, lines and word windows of whole texts as numpy arrays.

A word is a run of characters other than ASCII white space.  Words and windows
are compared by 64-bit hashes computed for a whole slice of texts at once;
``slices`` keeps a slice small whatever the length of the record batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
LONG_SPAN = 512
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD6E8FEB86659FD93 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below ``size``."""
    ups = np.full(size, base, dtype=np.uint64)
    downs = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups), np.cumprod(downs)


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_powers``, with the size rounded up so that few tables are ever made."""
    return _powers(base, 1 << max(16, int(size).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit hashes over all output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums with a leading zero."""
    out = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=out[1:])
    return out


class Texts:
    """The bytes, words and lines of a slice of texts; a null text counts as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][: len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        self.bytes = data[offsets[0]: offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.space = _SPACE[self.bytes]
        word = ~self.space
        before = np.zeros(len(word) + 1, dtype=bool)  # whether the same text has a word byte just before
        before[1:] = word
        before[self.offsets] = False
        self.starts = np.flatnonzero(word & ~before[:-1])
        after = np.append(word[1:], [False, False])  # and just after
        after[self.offsets[1:] - 1] = False
        self.ends = np.flatnonzero(word & ~after[: len(word)]) + 1
        #: Index of each text's first word, and one past the last.
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = _sums(flags.astype(np.int64))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges, equal for equal bytes."""
        ups, downs = powers(_BASE, len(self.bytes) + 1)
        sums = _sums((self.bytes + np.uint64(1)) * ups[: len(self.bytes)])
        hashes = mix((sums[ends] - sums[starts]) * downs[starts] + (ends - starts).astype(np.uint64))
        for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():  # patterned long ranges could share such a sum
            digest = blake2b(self.bytes[starts[i]: ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        return hashes

    def words(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def word_bytes(self, i: int, j: int) -> bytes:
        """Words i to j-1 of the slice joined by one space."""
        return b" ".join(self.bytes[self.starts[i]: self.ends[j - 1]].tobytes().split()) if j > i else b""


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    ups, downs = powers(_WINDOW_BASE, len(words) + 1)
    sums = _sums(words * ups[: len(words)])
    return mix((sums[size:] - sums[:n]) * downs[:n])


def whole_windows(first: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which window starts lie in one text with all their words; ``first`` as in Texts."""
    n = max(n_words - size + 1, 0)
    left = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    return left >= size


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into parts of about ``most`` bytes of text, at least a row each."""
    sizes = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset:][: len(sizes) + 1] if len(sizes) else [0]
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + most, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j
