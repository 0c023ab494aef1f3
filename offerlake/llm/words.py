"""Words and word runs of Arrow text columns as 64-bit hashes, computed with NumPy.

A text operator that compares runs of words needs a hash per word, not the word. The
functions here find and hash all words of a batch at once, at a few nanoseconds a byte,
where a loop over Python strings takes a microsecond a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one step; the tables of powers have this length.
STEP = 1 << 18
#: A longer word is hashed by BLAKE2: polynomials modulo 2**64 are weak on very long strings.
LONG_WORD = 1024

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_RUN = np.uint64(0xA0761D6478BD642F)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: White space, controls and ASCII punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int) -> np.ndarray:
    powers = np.full(STEP, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _byte_values(lower: bool) -> np.ndarray:
    values = np.frombuffer(hashlib.shake_128(b"bytes").digest(2048), np.uint64).copy()
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose high and low bits are all evenly spread."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts.

    hashes, starts and ends (byte positions in data) have one entry per word; text i
    begins at byte texts[i] and has the words offsets[i] to offsets[i + 1].
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def all_runs(self, length: int) -> np.ndarray:
        """Hashes of all runs of `length` words, also those that reach into the next text."""
        n = max(0, len(self.hashes) - length + 1)
        hashes = self.hashes[:n].copy()
        for i in range(1, length):
            hashes *= _RUN
            hashes += self.hashes[i : i + n]
        return mixed(hashes)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `length` words inside one text, and their first words' numbers."""
        hashes = self.all_runs(length)
        inside = np.ones(len(self.hashes), bool)
        for i in range(1, length):
            inside[self.offsets[1:][self.counts() >= i] - i] = False
        first = np.flatnonzero(inside[: len(hashes)])
        return hashes[first], first


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE) -> Words:
    """The words of each text; a null text has none. lower reads A-Z as a-z."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets.astype(np.int64) - offsets[0]
    if not len(data):
        nothing = np.zeros(0, np.int64)
        return Words(data, nothing.astype(np.uint64), nothing, nothing, np.zeros(len(texts) + 1, np.int64), offsets)
    inside = ~separators[data]
    first, last = np.ones(len(data), bool), np.ones(len(data), bool)
    first[1:], last[:-1] = ~inside[:-1], ~inside[1:]
    first[offsets[offsets < len(data)]] = True
    last[offsets[offsets > 0] - 1] = True
    starts, ends = np.flatnonzero(first & inside), np.flatnonzero(last & inside) + 1
    hashes = np.zeros(len(starts), np.uint64)
    values = _VALUES[lower]
    at = 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP, side="right")))
        begin = starts[at]
        if ends[until - 1] - begin <= STEP:
            piece = values[data[begin : ends[until - 1]]]
            piece *= _POWERS[: len(piece)]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece, dtype=np.uint64)])
            own = starts[at:until] - begin
            hashes[at:until] = (sums[ends[at:until] - begin] - sums[own]) * _INVERSES[own]
        at = until
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        word = data[starts[i] : ends[i]].tobytes()
        word = word.lower() if lower else word
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return Words(data, mixed(hashes), starts, ends, np.searchsorted(starts, offsets), offsets)


def slices(batch: pa.RecordBatch, texts: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts (the column's number) have up to `most` bytes, or one row."""
    sizes = batch.column(texts)
    sizes = np.cumsum(pc.binary_length(sizes).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(sizes):
        base = sizes[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(sizes, base + most, side="right")))
        yield batch.slice(at, until - at)
        at = until


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
