"""Words and word windows of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Words carry 64-bit hashes, so later steps compare numbers, not text.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SEED = np.random.Generator(np.random.PCG64(20240616))
_BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WINDOW_FACTORS = _SEED.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
# Bytes hashed together; the tables of powers stay this long unless one word is longer.
_SEGMENT = 1 << 20
_powers: dict[int, np.ndarray] = {}

# Text at a time for steps that make arrays of numbers many times its size.
FEW_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, length: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < length:
        steps = np.full(max(length, _SEGMENT + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _SEGMENT, "right")))
        length = int(ends[j - 1] - first)
        powers, inverse = _powers_of(_BASE, length + 1), _powers_of(_BASE_INVERSE, length + 1)
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[first:first + length]] * powers[:length], out=sums[1:])
        at = starts[i:j] - first
        out[i:j] = (sums[ends[i:j] - first] - sums[at]) * inverse[at]
        i = j
    return mix(out)


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of many texts end to end; text ``i`` is ``data[offsets[i]:offsets[i+1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """From an Arrow text column; a null text is empty."""
        parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
        datas, lengths = [], []
        for part in parts:
            part = part.cast(pa.large_binary()).fill_null(b"")
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
            if len(part):
                body = part.buffers()[2]
                if body is not None:
                    datas.append(np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]])
                lengths.append(np.diff(offsets))
        data = datas[0] if len(datas) == 1 else np.concatenate([np.empty(0, np.uint8), *datas])
        ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *lengths]))
        return cls(data, ends)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


@dataclass(frozen=True)
class Words:
    """Byte spans and hashes of the words of many texts; text ``i`` holds words
    ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, lower: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
        """Find the words; with ``lower``, A-Z count as a-z in the hashes. ``breaks`` tells for
        each byte value whether it ends a word."""
        data = texts.data
        inside = np.concatenate([[False], ~breaks[data], [False]])
        begins = inside[1:] & ~inside[:-1]
        finishes = inside[:-1] & ~inside[1:]
        # A word ends with its text, also where the next text goes on without a space.
        cuts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        begins[cuts] = inside[cuts + 1]
        finishes[cuts] = inside[cuts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
        hashes = span_hashes(LOWER[data] if lower else data, starts, ends)
        return cls(starts, ends, np.searchsorted(starts, texts.offsets), hashes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of ``size`` words that lie within one text.

        A start is the index of the window's first word."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = self.hashes[:n] * _WINDOW_FACTORS[0]
        for j in range(1, size):
            total += self.hashes[j:n + j] * _WINDOW_FACTORS[j]
        owners = self.owners()
        at = np.flatnonzero(owners[:n] == owners[size - 1:])
        return at, mix(total[at] + np.uint64(size))

    def sequence(self, i: int) -> int:
        """The hash of all words of text ``i`` as one window."""
        own = self.hashes[self.first[i]:self.first[i + 1]]
        total = (own * _WINDOW_FACTORS[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        return int(mix(np.array([total], dtype=np.uint64))[0])


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words beginning at one of ``starts``."""
    opened = np.bincount(starts, minlength=n_words + 1)
    closed = np.bincount(starts + size, minlength=n_words + 1)
    return np.cumsum(opened - closed)[:n_words] > 0


def sorting_order(keys: np.ndarray) -> np.ndarray:
    """The order that sorts 64-bit hashes; equal ones keep theirs.

    Numbers sort many times faster than places do, so each hash gives up its last bits to its
    place. The few hashes that differ in those bits alone are put right afterwards."""
    bits = np.uint64(max(1, (len(keys) - 1).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    packed = np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    ranked = keys[order]
    wrong = ranked[1:] < ranked[:-1]
    if wrong.any():
        tops = packed >> bits
        again = np.isin(tops, tops[1:][wrong])
        order[again] = order[again][np.argsort(ranked[again], kind="stable")]
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 64-bit hashes in ascending order, the order that sorts ``keys``, and where each begins in it.
    Equal keys keep their order."""
    order = sorting_order(keys)
    ranked = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(keys)])
    return ranked[begins], order, begins


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20):
    """``batch`` in runs of whole rows with at most ``most_bytes`` of text each, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        limit = most_bytes + (sizes[at - 1] if at else 0)
        end = max(at + 1, int(np.searchsorted(sizes, limit, "right")))
        yield batch.slice(at, end - at)
        at = end


def free_unused_memory() -> None:
    """Hand memory that this process has freed back to the machine.

    Python workers are used again by later tasks, often those of other operators. What they keep for themselves would add up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
