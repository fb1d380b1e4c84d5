"""Telling prose from junk by how far a text's make-up lies from that of its language.

A text is described by two histograms: how its characters fall into classes (small letters,
digits, symbols and so on), and how often the commonest words of each language occur. The
same histograms summed over all documents of a language are its references. A text whose
Jensen-Shannon distance from every reference of its language is too large is rejected; very short texts,
whose histograms say little, are not compared.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.textarrays import FEW_BYTES, IS_SPACE, Texts, Words, covered, distinct, free_unused_memory, mix, slices, span_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Words from which each histogram is compared, and the largest distance that passes.
MIN_WORDS_CHARACTERS, MAX_CHARACTER_DISTANCE = 50, 0.32
MIN_WORDS_COMMON, MAX_COMMON_DISTANCE = 150, 0.28

# The commonest words of each language.
COMMON_WORDS = {
    "en": "the of and to a in that is was for with as on be by it at from this are or an have not",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se avec ce",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}
_LISTED = sorted({word for words in COMMON_WORDS.values() for word in words.split()})

# Character classes by byte: a character counts by its first byte.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".,", "!?;:'\"()-", "#*$%&|<>")
_OTHER, _BEYOND_ASCII, _WITHIN = len(_CLASSES), len(_CLASSES) + 1, len(_CLASSES) + 2
_CLASS_OF = np.full(256, _OTHER)
_CLASS_OF[128:192], _CLASS_OF[192:] = _WITHIN, _BEYOND_ASCII
for _i, _letters in enumerate(_CLASSES):
    _CLASS_OF[list(_letters.encode())] = _i
_SYMBOLS = _CLASSES.index("#*$%&|<>")

# What the counts of one text sum to in the references, rounding aside.
_WEIGHT = 1_000_000

# Histograms of characters and, where there is a word list, of common words, by language.
References = dict[str, tuple[np.ndarray, np.ndarray | None]]

QUALITY = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
           "character_distance:double,common_word_distance:double,base_failed:boolean,kept:boolean>")


def _per_text(at: np.ndarray, texts: Texts) -> np.ndarray:
    """How many of the ascending byte positions ``at`` lie in each text."""
    return np.diff(np.searchsorted(at, texts.offsets))


def _histograms(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and common words of each text, as counts; the last word column is all others."""
    n = len(texts)
    owners = np.repeat(np.arange(n), np.diff(texts.offsets))
    classes = np.bincount(owners * (_WITHIN + 1) + _CLASS_OF[texts.data], minlength=n * (_WITHIN + 1))
    listed = Words.of(Texts.of(pa.array(_LISTED))).hashes
    order = np.argsort(listed)
    place = order[np.minimum(np.searchsorted(listed[order], words.hashes), len(listed) - 1)]
    column = np.where(listed[place] == words.hashes, place, len(listed))
    common = np.bincount(words.owners() * (len(listed) + 1) + column, minlength=n * (len(listed) + 1))
    return classes.reshape(n, -1)[:, :_WITHIN], common.reshape(n, -1)


def _distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of ``counts`` from ``reference``."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _languages(tags: pa.Array) -> np.ndarray:
    """The language of each tag: ``en`` for ``EN``, ``en-US`` and ``en_GB``. Null where the tag isn't a
    code of two or three letters, so there are never more than some 18,000 languages."""
    codes = [(tag or "").lower().replace("_", "-").split("-")[0] for tag in tags.to_pylist()]
    return np.array([code if len(code) in (2, 3) and code.isascii() and code.isalpha() else None for code in codes], object)


def language_references(docs: DataFrame) -> References:
    """Both histograms summed over all documents of each language. Every document weighs the
    same, so a few very long ones don't set the norm. A language outside ``COMMON_WORDS`` has only that of
    characters.

    One row of some eighty counts per task and language is summed up."""
    size = _WITHIN + len(_LISTED) + 1

    def totals(batches):
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size, np.int64))
        for whole in batches:
            for batch in slices(whole, "text", FEW_BYTES):
                texts = Texts.of(batch.column("text"))
                both = np.hstack([_WEIGHT * x // np.maximum(x.sum(axis=1, keepdims=True), 1)
                                  for x in _histograms(texts, Words.of(texts, lower=True))])
                languages = _languages(batch.column("lang"))
                for language in set(languages) - {None}:
                    sums[language] += both[languages == language].sum(axis=0)
        for language, total in sums.items():
            yield pa.record_batch({"lang": [language] * size, "at": np.arange(size), "n": total})
        free_unused_memory()

    rows = (docs.select("lang", "text").mapInArrow(totals, "lang string, at long, n long")
            .groupBy("lang", "at").agg(F.sum("n").alias("n")).collect())
    found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size, np.int64))
    for row in rows:
        found[row["lang"]][row["at"]] = row["n"]
    return {language: (x[:_WITHIN], x[_WITHIN:] if language in COMMON_WORDS else None) for language, x in found.items() if x.sum()}


def score_quality(docs: DataFrame, references: References | None = None) -> DataFrame:
    """The rows of ``docs`` with a struct ``quality``: counts, distances and whether to keep the text.

    ``docs`` has ``text`` and ``lang``. A text fails at once with fewer than ``MIN_WORDS`` words or
    with more than half of them in repeated runs of three; a null text has no words. The others
    are compared with the references of their language, or where it is null with the nearest. A language outside
    ``COMMON_WORDS`` may have few documents, and junk among them: its texts also pass if their characters are near
    those of a language with a word list. Distances that were not taken are null. References are measured over
    ``docs`` unless given. A column of ``docs`` named ``quality`` is replaced.
    """
    references = language_references(docs) if references is None else references
    kept = docs.drop("quality")

    def score(batches):
        for whole in batches:
            for batch in slices(whole, "text", FEW_BYTES):
                yield pa.RecordBatch.from_arrays([*batch.columns, _quality(batch, references)], names=[*batch.schema.names, "quality"])
        free_unused_memory()

    return kept.mapInArrow(score, kept.select("*", F.lit(None).cast(QUALITY).alias("quality")).schema)


def _quality(batch: pa.RecordBatch, references: References) -> pa.StructArray:
    texts = Texts.of(batch.column("text"))
    words = Words.of(texts, lower=True)
    classes, common = _histograms(texts, words)
    n_words = words.counts
    repeats = _repeated_words(texts)
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
    nearest = np.full((2, len(texts)), np.inf)
    languages = _languages(batch.column("lang"))
    unlisted = np.array([language not in COMMON_WORDS for language in languages], bool)
    for language, reference in references.items():
        mine = (languages == language) | np.equal(languages, None)
        compared = (mine | unlisted if language in COMMON_WORDS else mine, mine)
        for k, (counts, expected, rows) in enumerate(zip((classes, common), reference, compared, strict=True)):
            if expected is not None and rows.any():
                nearest[k, rows] = np.minimum(nearest[k, rows], _distance(counts[rows], expected))
    nearest[0, n_words < MIN_WORDS_CHARACTERS] = np.inf
    nearest[1, n_words < MIN_WORDS_COMMON] = np.inf
    taken = np.isfinite(nearest)
    far = (taken & (nearest > [[MAX_CHARACTER_DISTANCE], [MAX_COMMON_DISTANCE]])).any(axis=0)
    outside = np.flatnonzero(~IS_SPACE[texts.data] & (_CLASS_OF[texts.data] != _WITHIN))
    columns = {
        "n_words": n_words, "word_chars": _per_text(outside, texts), "n_symbols": classes[:, _SYMBOLS],
        "n_dup_lines": _repeated_lines(texts, words), "n_repeat_words": repeats,
        "character_distance": pa.array(nearest[0], mask=~taken[0]), "common_word_distance": pa.array(nearest[1], mask=~taken[1]),
        "base_failed": failed, "kept": ~(failed | far)}
    return pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def _repeated_words(texts: Texts) -> np.ndarray:
    """Words of each text that lie in a run of three words found twice or more in it."""
    words = Words.of(texts)
    at, hashes = words.windows(3)
    keys, order, begins = distinct(hashes + mix(words.owners()[at].astype(np.uint64) + np.uint64(1)))
    times = np.diff(np.append(begins, len(order)))
    inside = covered(at[order[np.repeat(times, times) > 1]], 3, len(words.starts))
    return np.diff(np.concatenate([[0], np.cumsum(inside)])[words.first])


def _repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.append(starts[1:], len(texts.data)), np.append(breaks, len(texts.data))[np.searchsorted(breaks, starts)])
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owners = np.searchsorted(texts.offsets, starts, "right") - 1
    _, order, begins = distinct(span_hashes(texts.data, starts, ends) + mix(owners.astype(np.uint64) + np.uint64(1)))
    return np.bincount(owners, minlength=len(texts)) - np.bincount(owners[order[begins]], minlength=len(texts))
