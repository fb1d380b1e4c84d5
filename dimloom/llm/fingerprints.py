"""Fingerprints of texts from prefix polynomial hashes.

The hash of a text's first i bytes is a polynomial in a fixed base, modulo a prime. With the
hashes of all prefixes, the hash of any span follows in one step, so two spans can be compared
without reading them. A fingerprint keeps the hashes at some places that the text itself
chooses: the same stretch has the same places wherever it stands. From two fingerprints follows
which stretches between places both texts hold. The hashes of a few bytes after each place are
kept too: in texts with many scattered edits, their share tells how much is still in common.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.textarrays import free_unused_memory, mix

# The largest primes below 2**31. The second guards the comparison of whole texts.
PRIMES = (2147483647, 2147483629)
BASE = 911382323
# A fingerprint holds about half as many places to as many; repetitive texts may have some more.
PLACES = 64
# Bytes that decide whether a place is chosen, and the shortest inner stretch that counts as shared.
WINDOW, SHORTEST = 8, 16
# Bytes after each place that are hashed on their own. Their hashes are cut to 24 bits.
SAMPLE = 32
# Bytes hashed at a time. Sums of so many terms below 2**40 stay within 64 bits.
_BLOCK = 1 << 20
# Powers of the base are looked up in two steps, so the tables stay small however long a text is.
_STEP = 1 << 12
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _products(factor: int, prime: int, table: np.ndarray, length: int) -> np.ndarray:
    """``table``, powers of ``factor`` modulo ``prime``, made ``length`` long or longer."""
    while len(table) < length:
        table = np.concatenate([table, table * pow(factor, len(table), prime) % prime])
    return table


def _powers(prime: int, exponents: np.ndarray) -> np.ndarray:
    """The base to each of ``exponents``, modulo ``prime``."""
    low, high = _tables.get(prime, (np.ones(1, np.int64), np.ones(1, np.int64)))
    low = _products(BASE, prime, low, _STEP)
    high = _products(pow(BASE, _STEP, prime), prime, high, int(np.max(exponents, initial=0)) // _STEP + 1)
    _tables[prime] = low, high
    return high[exponents // _STEP] * low[exponents % _STEP] % prime


def _prefix_sums(text: bytes, prime: int):
    """The hashes of all prefixes but the empty one, a block at a time."""
    values, carried = np.frombuffer(text, np.uint8), 0
    for at in range(0, len(text), _BLOCK):
        own = values[at:at + _BLOCK]
        sums = np.cumsum((own + np.int64(1)) * _powers(prime, np.arange(at, at + len(own)))) + carried
        carried = sums[-1] = sums[-1] % prime
        yield at + 1, sums


class PrefixHashes:
    """The hashes of all prefixes of a text's UTF-8 bytes, for one prime."""

    def __init__(self, text: bytes, prime: int = PRIMES[0]) -> None:
        self.prime, self.length = prime, len(text)
        self.sums = np.zeros(len(text) + 1, np.int64)
        for at, sums in _prefix_sums(text, prime):
            self.sums[at:at + len(sums)] = sums

    def spans(self, starts: np.ndarray, ends: np.ndarray, shift: int | np.ndarray) -> np.ndarray:
        """Hashes of spans as if each began at ``shift``, which must not lie before its start."""
        own = (self.sums[ends] - self.sums[starts]) % self.prime
        return own * _powers(self.prime, shift - starts) % self.prime

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` bytes from each start on are equal, up to a chance of 2**-31."""
        shift = max(start, other_start)
        one = self.spans(np.array([start]), np.array([start + length]), shift)
        return bool(one == other.spans(np.array([other_start]), np.array([other_start + length]), shift))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many bytes are equal from ``start`` here and ``other_start`` there on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.equal(start, other, other_start, middle) else (low, middle - 1)
        return low


def _places(text: bytes) -> np.ndarray:
    """Places in ``text``, both ends among them, that depend on the bytes around them only.

    A place is chosen where the hash of the bytes that follow is the smallest within ``reach``
    on either side. What is smallest within a wide reach is so within a narrow one, so a longer text's
    places are among those of a shorter one that holds the same stretch. Stretches that repeat themselves have no
    smallest hash and get evenly spaced places. In a short text every byte is a place."""
    if len(text) < PLACES:
        return np.arange(len(text) + 1)
    reach = 1 << max(1, (len(text) // PLACES).bit_length() - 1)
    ranks = np.empty(len(text) - WINDOW + 1, np.uint32)
    windows = np.ndarray(len(ranks), np.uint64, text, strides=(1,))
    for at in range(0, len(ranks), _BLOCK):
        ranks[at:at + _BLOCK] = mix(windows[at:at + _BLOCK]) >> np.uint64(32)
    least, width = ranks, 1  # the smallest of ``width`` ranks from each place on
    while width < reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    middle = ranks[reach:len(ranks) - reach]
    chosen = np.flatnonzero((middle < least[:len(middle)]) & (middle <= least[reach + 1:])) + reach
    places = np.concatenate([[0], chosen, [len(text)]])
    wide = np.flatnonzero(np.diff(places) > 8 * reach)
    return np.unique(np.concatenate([places, *(np.arange(places[i], places[i + 1], 2 * reach) for i in wide)]))


def fingerprint(text: str | None) -> str:
    """Length and whole hash in hexadecimal, then the places and the hashes of the text up to them,
    in base 64. Equal texts have equal fingerprints; a null text counts as empty."""
    data = (text or "").encode()
    hashes = PrefixHashes(data)
    guard = 0
    for _, guarded in _prefix_sums(data, PRIMES[1]):
        guard = int(guarded[-1])
    whole = int(hashes.sums[-1] % PRIMES[0]) << 31 | guard
    places = _places(data)
    samples = hashes.spans(places, np.minimum(places + SAMPLE, len(data)), len(data))
    # As if each prefix ended and each sample began at the start of the text, so that it doesn't matter where they stand.
    sums = hashes.sums[places] % PRIMES[0] * _powers(PRIMES[0], len(data) - places) % PRIMES[0]
    sums, samples = np.stack([sums, samples]) * pow(BASE, -len(data), PRIMES[0]) % PRIMES[0]
    # Byte by byte, as the high bytes of most places are zero and compress well.
    planes = np.stack([places, sums, samples & 0xFFFFFF]).astype("<u4").view(np.uint8).reshape(3, -1, 4).transpose(0, 2, 1)
    return f"{len(data):x}:{whole:016x}:{b64encode(planes.tobytes()).decode()}"


@lru_cache(maxsize=64)
def _read(mark: str) -> tuple[int, str, np.ndarray, np.ndarray, np.ndarray]:
    length, whole, packed = mark.split(":")
    planes = np.frombuffer(b64decode(packed), np.uint8).reshape(3, 4, -1)
    places, sums, samples = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0].astype(np.int64)
    return int(length, 16), whole, places, sums, samples


def _covered(starts: np.ndarray, ends: np.ndarray) -> int:
    """How many bytes lie in at least one of the stretches."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    return int(np.maximum(ends - np.maximum(starts, np.concatenate([[0], ends[:-1]])), 0).sum())


def likeness_of(one: str, other: str) -> float:
    """The share of the longer text that both have in common, 0 to 1, wherever it stands.

    The larger of two measures: the whole stretches between places that both texts hold, of which an edit costs the
    one around it, and an estimate from the samples, which many scattered edits lower only by
    what they touch. Exactly 1 only for equal texts."""
    (n, whole, places, sums, samples), (m, other_whole, other_places, other_sums, other_samples) = _read(one), _read(other)
    if (n, whole) == (m, other_whole):
        return 1.0
    # Between two pairs of places equally far apart, the texts are equal if what the hashes differ
    # by, moved to a common start, is the same at both.
    apart = other_places - places[:, None]
    differ = (other_sums - sums[:, None]) * _powers(PRIMES[0], places)[:, None] % PRIMES[0]
    keys = ((apart << 31) + differ).ravel()
    ranked = np.sort(keys)
    repeated = ranked[1:][ranked[1:] == ranked[:-1]]
    _, at, other_at = np.intersect1d(samples, other_samples, return_indices=True)
    # Each sample stands for the stretch up to the next place. The wider spaced places are among the others.
    mine, theirs = np.diff(places, append=n)[at].sum(), np.diff(other_places, append=m)[other_at].sum()
    sampled = min(int(max(mine, theirs)), n, m)
    if not len(repeated):
        return min(sampled, max(n, m) - 1) / max(n, m)
    # Pairs are in the order of their places, so the first and last with a key are a stretch's ends.
    at = np.flatnonzero(np.isin(keys, repeated))
    at = at[np.argsort(keys[at], kind="stable")]
    begins = np.flatnonzero(np.concatenate([[True], keys[at[1:]] != keys[at[:-1]]]))
    first, last = at[begins], at[np.append(begins[1:], len(at)) - 1]
    starts, ends = places[first // len(other_places)], places[last // len(other_places)]
    long = (ends - starts >= SHORTEST) | (first == 0) | (last == len(keys) - 1)
    starts, ends, moved = starts[long], ends[long], apart.ravel()[first[long]]
    shared = max(sampled, min(_covered(starts, ends), _covered(starts + moved, ends + moved)))
    return min(shared, max(n, m) - 1) / max(n, m)


def likeness(one: str | Column, other: str | Column) -> Column:
    """:func:`likeness_of` two columns of fingerprints; null where either is null."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness_of(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    return compare(one, other)


def fingerprint_texts(docs: DataFrame, compared: dict[str, tuple[str, str]] | None = None, **columns: str) -> DataFrame:
    """Replace text columns by fingerprints: ``fingerprint_texts(docs, mark="text")`` gives the rows of
    ``docs`` with ``mark`` in place of ``text``. A null text has the fingerprint of an empty one.

    ``compared`` names further columns and the two fingerprints whose :func:`likeness_of` each holds, which is
    null where either is null. They are worked out in the same step, so a task needs one Python worker for both."""
    pairs = compared or {}
    kept = docs.drop(*(name for name in (*columns, *pairs) if name not in columns.values()))
    names = {text: name for name, text in columns.items()}

    def replace(batches):
        for batch in batches:
            found = {names.get(name, name): pa.array(map(fingerprint, column.to_pylist()), pa.string()) if name in names else column
                     for name, column in zip(batch.schema.names, batch.columns, strict=True)}
            for name, (one, other) in pairs.items():
                both = zip(found[one].to_pylist(), found[other].to_pylist(), strict=True)
                found[name] = pa.array([None if None in pair else likeness_of(*pair) for pair in both], pa.float64())
            yield pa.RecordBatch.from_arrays(list(found.values()), names=list(found))
        free_unused_memory()

    schema = kept.withColumnsRenamed(names).select("*", *(F.lit(None).cast("double").alias(name) for name in pairs)).schema
    return kept.mapInArrow(replace, schema)
