"""Finding and masking personal data in texts.

One pass of an Aho-Corasick automaton finds anchors: at-signs, address schemes, words that
announce an identifier, and the digit pairs that numbers begin with. Only where an anchor
lies does a parser look closer: it widens the anchor to the run of characters that its kind
allows, and checks the run's form, check digits or value ranges.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "iban", "account", "secret")

SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

_DIGITS = "0123456789"
# Characters that a match of each kind may hold, and its form.
_RUNS = {
    "email": re.compile(r"[A-Za-z0-9._%+@-]+"),
    "ip": re.compile(r"[0-9.]+"),
    "card": re.compile(r"[0-9 -]+"),
    "phone": re.compile(r"[+0-9 ().-]+"),
}
# Only matches with a group count: one that ends before it skips a stretch that no match can begin
# in, so that the time grows with a run's length and not with its square.
_FORMS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# Addresses that name a user, and values that follow a word announcing them.
_URL = re.compile(r"[A-Za-z]+://[^\s/@:]+(?::[^\s/@]*)?@[^\s/@]+(?:/[^\s]*)?")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ACCOUNT = re.compile(r"(?: (?i:no|number|nr))?[.:#= ]{1,3}([0-9]{6,17})(?![0-9A-Za-z])")
_SECRET = re.compile(r" ?[=:] ?[\"']?([^\s,;\"']{8,})")
_ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")

_SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
# In small letters; they announce a value however they are capitalised, but access keys begin with AKIA only.
_CUES = {"iban": ("iban",), "account": ("account", "acct"),
         "secret": ("password", "passwd", "api_key", "apikey", "secret_key", "token", "akia")}


@cache
def _anchors() -> ahocorasick.Automaton:
    found: dict[str, tuple[str, ...]] = {"@": ("email",), "+": ("phone",)}
    for a in _DIGITS:
        found[f"{a}."] = ("ip",)
        for b in _DIGITS:
            found |= {f"{a}{gap}{b}": ("card",) for gap in ("", " ", "-")}
    found |= {scheme: ("url",) for scheme in _SCHEMES}
    found |= {word: (kind,) for kind, words in _CUES.items() for word in words}
    automaton = ahocorasick.Automaton()
    for word, kinds in found.items():
        automaton.add_word(word, (kinds[0], len(word)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in found.split("."))
    digits = re.sub("[^0-9]", "", found) if kind in ("card", "phone") else ""
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def _valid_iban(found: str) -> bool:
    plain = found.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _after_cue(text: str, kind: str, begin: int, end: int) -> tuple[int, int] | None:
    """The value that a scheme or an announcing word, at ``begin`` to ``end``, belongs to."""
    if kind == "url":
        found = _URL.match(text, begin)
        return found and found.span()
    if kind == "iban":
        found = _IBAN.search(text, end, end + 48)
        # An account number may run into a following word; take the longest valid part.
        for stop in range(found.end() if found else 0, found.start() + 14 if found else 0, -1):
            if text[stop - 1] != " " and _valid_iban(text[found.start():stop]):
                return found.start(), stop
        return None
    if text[begin:end] != "AKIA" and text[begin:end].lower() == "akia":
        return None
    if found := kind == "secret" and _ACCESS_KEY.match(text, begin):
        return found.span()
    found = (_ACCOUNT if kind == "account" else _SECRET).match(text, end)
    return found and found.span(1)


def _small_letters(text: str) -> str:
    """``text`` with A-Z lower-cased and nothing else, so that every character keeps its place."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def spans_of(text: str | None) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all personal data in ``text``, in characters, end exclusive.

    Spans of one kind don't overlap; those of several kinds may. A null text has none.
    """
    found = []
    done = dict.fromkeys(KINDS, 0)  # up to where each kind has been looked for
    for last, (kind, length) in _anchors().iter(_small_letters(text or "")):
        begin = last + 1 - length
        if begin < done[kind]:
            continue
        if kind not in _FORMS:
            if span := _after_cue(text, kind, begin, last + 1):
                found.append((span[0], kind, span[1]))
                done[kind] = span[1]
            continue
        start = begin
        while start > done[kind] and _RUNS[kind].match(text[start - 1]):
            start -= 1
        end = _RUNS[kind].match(text, begin).end()
        found += [(m.start(), kind, m.end()) for m in _FORMS[kind].finditer(text, start, end) if m[1] and _valid(kind, m[0])]
        done[kind] = end
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def masked(text: str | None, spans: list[tuple[int, str, int]]) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the
    first is named and all their characters go."""
    if not spans:
        return text
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``spans``, the personal data found in ``text``, and ``masked_text``.

    Spans count characters and exclude their end. A null text stays null and has no spans.
    Columns of ``docs`` that already have these names are replaced.
    """
    kept = docs.drop("spans", "masked_text")

    def search(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = [spans_of(text) for text in texts]
            rows = [[{"kind": kind, "start": start, "end": end} for start, kind, end in own] for own in spans]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, _SPAN_TYPE), pa.array(map(masked, texts, spans), pa.string())],
                names=[*batch.schema.names, "spans", "masked_text"])

    schema = kept.select("*", F.lit(None).cast(SPANS).alias("spans"), F.lit(None).cast("string").alias("masked_text")).schema
    return kept.mapInArrow(search, schema)
