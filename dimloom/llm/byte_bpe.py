"""Byte-level BPE: texts to token ids and back.

Texts are split by the tokenizer's pattern. Each task keeps its new distinct pieces in DuckDB and runs a
recursive query over them: the pairs of neighbouring tokens join the merge table, and every piece
contracts its leftmost pair of lowest rank, until no pair of any piece can merge. The ids are then
looked up in the vocabulary, which gives the bytes that they stand for.
"""

from __future__ import annotations

import base64
from functools import cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.textarrays import FEW_BYTES, Texts, free_unused_memory, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that can't begin a white-space character. A blank before one of them belongs to the piece that follows.
_BEGINS_WORD = np.zeros(256, bool)
_BEGINS_WORD[33:127] = _BEGINS_WORD[0xC3:0xF5] = True
_BEGINS_WORD[0xE1:0xE4] = False

# The first query keeps every step of a piece, which is fastest for words, but makes strings that grow
# with the square of the length. Longer pieces, such as sentences written without blanks, go
# through the second, which keeps only the latest token of each position.
LONG_PIECE = 128
# Pieces contracted at a time, and pieces remembered by a task besides those of the texts at hand.
_PIECES_AT_ONCE, _PIECES_KEPT = 50_000, 100_000

# A piece is a string with one character for each token. From this one on, each takes four bytes.
_FIRST_CHARACTER = 0x10000
# A rank times 1024 plus a position is smallest for the leftmost pair of lowest rank.
_CONTRACT = f"""
WITH RECURSIVE steps(piece, tokens) AS (
    SELECT piece, tokens FROM pieces
    UNION ALL
    (WITH neighbours AS (
        SELECT piece, tokens, i, substring(tokens, i, 2) AS pair
        FROM (SELECT piece, tokens, unnest(range(1, length(tokens))) AS i FROM steps)
    ), lowest AS (
        SELECT piece, any_value(tokens) AS tokens, min(merged << 10 | i) AS best
        FROM neighbours JOIN pairs USING (pair) GROUP BY piece
    )
    SELECT piece, left(tokens, (best & 1023) - 1) || chr(({_FIRST_CHARACTER} + (best >> 10))::INT) || substring(tokens, (best & 1023) + 2)
    FROM lowest)
)
SELECT arg_min(tokens, length(tokens)) AS tokens FROM steps GROUP BY piece ORDER BY piece
"""

# Here each token is a row, and a place is its piece times 2**32 plus its position. Each step contracts all pairs of a piece's lowest
# rank, every second one where they overlap. The result is the same as one pair at a time, because in a
# trained vocabulary a new token only forms pairs of higher rank. A token merged into the one before becomes -1.
_CONTRACT_LONG = """
WITH RECURSIVE tokens(place, token) USING KEY (place) AS (
    SELECT place, token FROM pieces
    UNION
    (WITH neighbours AS (
        SELECT place >> 32 AS piece, place, token, lead(place) OVER bypiece AS after, lead(token) OVER bypiece AS following
        FROM recurring.tokens WHERE token >= 0 AND place >> 32 IN (SELECT place >> 32 FROM tokens)
        WINDOW bypiece AS (PARTITION BY place >> 32 ORDER BY place)
    ), lowest AS (
        SELECT piece, place, after, merged
        FROM neighbours n JOIN merges m ON m.token = n.token AND m.following = n.following
        QUALIFY merged = min(merged) OVER (PARTITION BY piece)
    ), begins AS (
        SELECT *, lag(after) OVER (PARTITION BY piece ORDER BY place) IS DISTINCT FROM place AS begin FROM lowest
    ), overlapping AS (
        SELECT *, sum(begin::INT) OVER (PARTITION BY piece ORDER BY place) AS run FROM begins
    ), chosen AS (
        SELECT * FROM overlapping QUALIFY row_number() OVER (PARTITION BY piece, run ORDER BY place) % 2 = 1
    )
    SELECT place, merged FROM chosen UNION ALL SELECT after, -1 FROM chosen)
)
SELECT list(token ORDER BY place) AS ids FROM tokens WHERE token >= 0 GROUP BY place >> 32 ORDER BY place >> 32
"""


def read_ranks(path: str) -> bytes:
    """A rank file's content: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class _Encoder:
    """One task's DuckDB tables and the pieces it has encoded so far."""

    def __init__(self, ranks: bytes, pattern: str) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.split = regex.compile(pattern).findall
        self.cut_at_blanks = pattern == SPLIT_PATTERN
        self.ids: dict[str, bytes] = {}
        self.single_bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.characters = np.frombuffer("".join(chr(_FIRST_CHARACTER + x) for x in self.single_bytes.tolist()).encode(), np.uint32)
        tokens = dict(zip(self.ranks.values(), self.ranks, strict=True))
        self.vocabulary = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())
        merges = [(self.ranks[token[:i]], self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                  for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self.db.register("given", pa.table(dict(zip(("token", "following", "merged"), np.array(merges, np.int32).T, strict=True))))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")
        self.db.unregister("given")
        self.db.execute(f"CREATE TABLE pairs AS SELECT chr({_FIRST_CHARACTER} + token) || chr({_FIRST_CHARACTER} + following) AS pair, "
                        "merged::BIGINT AS merged FROM merges")

    def _contract(self, query: str, pieces: pa.Table) -> pa.Array:
        self.db.register("pieces", pieces)
        found = self.db.execute(query).to_arrow_table().column(0).combine_chunks()
        self.db.unregister("pieces")
        return found

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces of at most ``LONG_PIECE`` bytes."""
        given = Texts.of(pa.array(pieces))
        characters = _strings(4 * given.offsets, self.characters[given.data])
        found = Texts.of(self._contract(_CONTRACT, pa.table({"piece": np.arange(len(pieces)), "tokens": characters})))
        tokens = np.frombuffer(found.data.tobytes().decode().encode("utf-32-le"), np.int32) - np.int32(_FIRST_CHARACTER)
        self._remember(pieces, tokens.tobytes(), found.offsets // 4)

    def _learn_long(self, pieces: list[str]) -> None:
        """Encode new pieces of any length."""
        data = [piece.encode() for piece in pieces]
        lengths = np.array([len(x) for x in data])
        places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + (np.repeat(np.arange(len(data)), lengths) << 32)
        ids = self._contract(_CONTRACT_LONG, pa.table({"place": places, "token": self.single_bytes[np.frombuffer(b"".join(data), np.uint8)]}))
        self._remember(pieces, ids.flatten().to_numpy().tobytes(), ids.offsets.to_numpy())

    def _remember(self, pieces: list[str], numbers: bytes, ends: np.ndarray) -> None:
        ends = (4 * ends).tolist()
        for i, piece in enumerate(pieces):
            self.ids[piece] = numbers[ends[i]:ends[i + 1]]

    def forget(self) -> None:
        self.ids.clear()

    def _words(self, texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The texts cut into stretches of whole pieces, and where each text begins among them.

        Most stretches are words that occur again and again, so only distinct ones need splitting."""
        begins = np.zeros(len(texts.data) + 1, bool)
        if self.cut_at_blanks:
            begins[:-2] = (texts.data[:-1] == 32) & _BEGINS_WORD[texts.data[1:]]
            # What follows a text's last blank is the next text.
            begins[texts.offsets - 1] = False
        begins[texts.offsets] = True
        starts = np.flatnonzero(begins[:-1])
        return _strings(np.append(starts, len(texts.data)), texts.data).dictionary_encode(), np.searchsorted(starts, texts.offsets)

    def _pieces(self, words: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all words end to end, and where each word begins among them."""
        alone = np.ones(len(words) + 1, bool)
        if self.cut_at_blanks:
            # A word that begins with its blank is split the same after any other, so many are split at once.
            second = words.data[np.minimum(words.offsets[:-1] + 1, words.offsets[1:] - 1)]
            alone[1:-1] = ((words.data[words.offsets[:-1]] != 32) | ~_BEGINS_WORD[second])[1:]
        split = list(map(self.split, _strings(words.offsets[alone], words.data).to_pylist()))
        pieces = pa.array(list(chain.from_iterable(split)), pa.string())
        first = np.searchsorted(Texts.of(pieces).offsets, words.offsets) if self.cut_at_blanks else np.cumsum([0, *map(len, split)])
        return pieces.dictionary_encode(), first

    def encode(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each text's ids, and the bytes they decode to."""
        words, first_word = self._words(Texts.of(column))
        pieces, first_piece = self._pieces(Texts.of(words.dictionary))
        distinct = pieces.dictionary.to_pylist()
        if len(self.ids) > _PIECES_KEPT:
            # Common pieces are met again here, so what goes is mostly rare.
            self.ids = {x: self.ids[x] for x in distinct if x in self.ids}
        fresh = []
        for x in distinct:
            if x not in self.ids:
                # A piece that is itself a token needs no contracting.
                if (rank := self.ranks.get(x.encode())) is None:
                    fresh.append(x)
                else:
                    self.ids[x] = rank.to_bytes(4, "little")
        if long := [x for x in fresh if len(x) > LONG_PIECE // 4 and len(x.encode()) > LONG_PIECE]:
            self._learn_long(long)
            fresh = [x for x in fresh if x not in self.ids]
        for at in range(0, len(fresh), _PIECES_AT_ONCE):
            self._learn(fresh[at:at + _PIECES_AT_ONCE])
        ids = [self.ids[x] for x in distinct]
        known = _lists(np.cumsum([0, *map(len, ids)]) // 4, pa.array(np.frombuffer(b"".join(ids), np.int32)))
        for indices, first in ((pieces.indices, first_piece), (words.indices, first_word)):
            found = known.take(indices)
            known = _lists(found.offsets.to_numpy()[first], found.flatten())
        decoded = self.vocabulary.take(known.values)
        return known, _strings(Texts.of(decoded).offsets[known.offsets.to_numpy()], Texts.of(decoded).data).cast(pa.binary())


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _strings(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


@cache
def _encoder(ranks: bytes, pattern: str) -> _Encoder:
    return _Encoder(ranks, pattern)


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The rows of ``docs`` with ``token_ids`` of ``text`` and ``decoded``, the bytes those ids stand for.

    ``ranks`` is the content of a rank file (:func:`read_ranks`). Strings of special tokens are
    ordinary text. A null text counts as empty and has no tokens. Columns of ``docs`` that
    already have these names are replaced.
    """
    kept = docs.drop("token_ids", "decoded")

    def encode(batches):
        encoder = _encoder(ranks, pattern)
        for whole in batches:
            for batch in slices(whole, "text", FEW_BYTES):
                yield pa.RecordBatch.from_arrays([*batch.columns, *encoder.encode(batch.column("text"))],
                                                 names=[*batch.schema.names, "token_ids", "decoded"])
        # Another task meets mostly other pieces.
        encoder.forget()
        free_unused_memory()

    schema = kept.select("*", F.lit(None).cast("array<int>").alias("token_ids"), F.lit(None).cast("binary").alias("decoded")).schema
    return kept.mapInArrow(encode, schema)
