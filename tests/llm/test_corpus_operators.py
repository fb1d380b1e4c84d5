"""Every corpus operator against a plain statement of its rules, on small odd corpora."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from dimloom.llm import byte_bpe, data_mixing, fingerprints, sharding, token_counts
from dimloom.llm.lm_scoring import score_texts
from dimloom.llm.personal_data import _luhn, find_personal_data, masked, spans_of
from dimloom.llm.quality_rules import score_quality
from dimloom.llm.substring_dedup import remove_repeated_passages
from dimloom.llm.textarrays import sorting_order
from tests.llm.texts import corpus, empty, prose


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_of(df) -> list[tuple[int, str | None]]:
    return [(r.doc_id, r.text) for r in df.collect()]


def test_repeated_passages_go_from_later_documents(spark):
    docs, first = corpus(spark), {}
    for doc_id, text in sorted(rows_of(docs), key=lambda r: r[0]):
        own = words(text)
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), doc_id)
    expected = []
    for doc_id, text in rows_of(docs):
        own = words(text)
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < doc_id for j in range(i, i + 13)}
        expected.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    got = remove_repeated_passages(docs).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(expected)
    assert all(r.n_removed == sum(run.end - run.start for run in r.removed) for r in got)
    assert remove_repeated_passages(empty(spark)).count() == 0


def test_plain_personal_data_matches_its_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(x) <= 255 for x in found.split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    # Made-up addresses and numbers, valid and not, run into each other.
    texts = ["a@b.c.d@e.f 1.2.3.4.5 1.2.3.256 01.002.3.4", "+1 (017) 555-7713+44 20 7946 0958 4845168114407329",
             "4845-1681-1440-7329 4845168114407328 é a.b@ü.de x@y.z-", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", ""]
    for text in [*texts, *(t for _, t in rows_of(corpus(spark)) if t)]:
        expected = {(m.start(), kind, m.end()) for kind, p in patterns.items() for m in re.finditer(p, text) if passes(kind, m[0])}
        assert {s for s in spans_of(text) if s[1] in patterns} == expected
    # Unbroken runs of a million characters.
    long = "1." + "2" * 10**6 + " x@" + "b" * 10**6 + "@c.d " + "a" * 10**6
    assert [s for s in spans_of(long) if s[1] in ("email", "ip")] == [(10**6 + 5, "email", 2 * 10**6 + 9)]
    text = "password=2b6e1f19a9 IBAN: DE89 3704 0044 0532 0130 00 https://bob:pw@host.org/x"
    assert masked(text, spans_of(text)) == "password=<secret> IBAN: <iban> <url>"
    # Made-up values after announcing words in other spellings; a letter that grows when lower-cased comes first.
    for text, expected in [("İ Password: 2b6e1f19a9", "İ Password: <secret>"), ("PASSWORD=2b6e1f19a9", "PASSWORD=<secret>"),
                           ("Token: 2b6e1f19a9", "Token: <secret>"), ("API_KEY=2b6e1f19a9", "API_KEY=<secret>"),
                           ("Iban DE89 3704 0044 0532 0130 00", "Iban <iban>"), ("ACCOUNT NUMBER: 1234567", "ACCOUNT NUMBER: <account>"),
                           ("HTTPS://bob:pw@host/x", "<url>"), ("Slovakia: population", "Slovakia: population")]:
        assert masked(text, spans_of(text)) == expected
    assert find_personal_data(corpus(spark)).count() == 17 and find_personal_data(empty(spark)).count() == 0


def test_shards_hold_near_equal_bytes_and_whole_groups(spark):
    docs = spark.createDataFrame([(i, prose(i % 900, 20 + i % 7)) for i in range(1000)], "doc_id long, text string")
    rows = sharding.assign_shards(docs, 8).collect()
    held, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        places[r.text].add(r.shard)
        assert r["size"] == len(r.text.encode()) + 8
    assert len(held) == 8 and max(held.values()) < 1.05 * min(held.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(p) == 1 for p in places.values())
    assert sharding.assign_shards(corpus(spark)).count() == 17 and sharding.assign_shards(empty(spark)).count() == 0


def test_cuts_are_the_best_of_all():
    sizes = [4, 1, 1, 4, 2, 7, 3]
    ends = sharding.minimax_cuts(sizes, 3)
    best = min(max(sum(sizes[:i]), sum(sizes[i:j]), sum(sizes[j:])) for i in range(8) for j in range(i, 8))
    assert max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends)) == best


def test_unigram_counts_match_the_tokenizer(spark):
    pieces = [("▁", -4.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -3.0), ("ba", -4.0), ("▁▁", -5.0), ("é", -3.0)]
    names = [("<unk>", 0.0), *pieces, *((f"<0x{i:02X}>", -1e9) for i in range(256))]
    reference = Tokenizer(models.Unigram(names, 0, True))
    texts = ["abab ab", "ba  é ba", "ü", "aü\n b", "", None, "ab" * 500]
    got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pieces)
    expected = {i: len(reference.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in got.collect()} == expected
    assert token_counts.count_tokens(empty(spark), pieces).count() == 0


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks=byte_bpe._Encoder(ranks, byte_bpe.SPLIT_PATTERN).ranks)
    for row in byte_bpe.encode_texts(corpus(spark), ranks).collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode_texts(empty(spark), ranks).count() == 0


def test_encoder_forgets_rare_pieces_and_keeps_common_ones(monkeypatch):
    encoder = byte_bpe._Encoder(byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken")), byte_bpe.SPLIT_PATTERN)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=encoder.ranks)
    monkeypatch.setattr(byte_bpe, "_PIECES_KEPT", 50)
    learned, learn = Counter(), encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learned.update(pieces), learn(pieces)))
    rng = random.Random(5)
    for _ in range(5):
        # Made-up words: two in every text, the others in one only.
        text = " ".join(["qzxvkj the wqpfzz", *("".join(rng.choices("bcdfgkqxz", k=9)) for _ in range(60)), "qzxvkj the wqpfzz"])
        assert encoder.encode(pa.array([text]))[0].to_pylist() == [reference.encode_ordinary(text)]
        assert len(encoder.ids) <= 50 + 70
    assert learned[" wqpfzz"] == 1 and learned[" the"] == 0


def test_long_pieces_without_blanks_equal_tiktoken(spark):
    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks=byte_bpe._Encoder(ranks, byte_bpe.SPLIT_PATTERN).ranks)
    rng = random.Random(7)
    # Made-up runs of letters, signs and blanks: overlapping equal pairs, lengths around the limit between the two queries.
    texts = ["a" * n for n in (127, 128, 129, 130, 1001, 30_000)] + [" " * 700 + "x", "=" * 999, "-=" * 300, "ab" * 500 + "a"]
    texts += ["".join(rng.choices("etaoinshr", k=n)) for n in range(120, 400, 7)]
    texts += ["".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(n)) for n in (40, 43, 300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, " ".join(texts)])], "doc_id long, text string")
    for row in byte_bpe.encode_texts(docs, ranks).collect():
        assert row.token_ids == reference.encode_ordinary(row.text)
        assert bytes(row.decoded) == row.text.encode()


@pytest.mark.parametrize("pattern", [byte_bpe.SPLIT_PATTERN, r"\p{L}+ \p{L}+|\s+|\S"])
def test_white_space_and_signs_split_as_in_the_whole_text(pattern):
    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    encoder = byte_bpe._Encoder(ranks, pattern)
    reference = tiktoken.Encoding("own", pat_str=pattern, special_tokens={}, mergeable_ranks=encoder.ranks)
    rng = random.Random(11)
    # Made-up runs of blanks, other white space, signs and parts of words.
    parts = [*"    \n\t\x1c\x85\xa0\u2003\u3000\u200bab1²é中🎉.'’“", "'s", "'ll", "light"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    ids, decoded = encoder.encode(pa.array([None, *texts]))
    assert ids.to_pylist() == [[], *map(reference.encode_ordinary, texts)]
    assert decoded.to_pylist() == [b"", *(reference.decode_bytes(x) for x in ids.to_pylist()[1:])]


def test_words_that_occur_again_are_split_once():
    encoder = byte_bpe._Encoder(byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken")), byte_bpe.SPLIT_PATTERN)
    split, lengths = encoder.split, []
    encoder.split = lambda text: lengths.append(len(text)) or split(text)
    text = "stone and river, " * 500
    ids, _ = encoder.encode(pa.array([text] * 20))
    assert len(ids[0]) == len(ids[19]) > 1500 and sum(lengths) < 100


def test_quality_counts_and_verdicts(spark):
    docs = corpus(spark)
    for row in score_quality(docs).collect():
        own, text = words(row.text), row.text or ""
        runs = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
        repeated = len({j for i in range(len(own) - 2) if runs[tuple(own[i:i + 3])] > 1 for j in range(i, i + 3)})
        lines = [line for line in text.split("\n") if words(line)]
        failed = len(own) < 50 or 100 * repeated > 50 * len(own)
        assert tuple(row.quality)[:5] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert row.quality.base_failed == failed and not (failed and row.quality.kept)
    assert score_quality(empty(spark)).count() == 0


def test_rules_tell_labelled_junk_from_prose(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = score_quality(spark.read.parquet(f"{tables}/documents.parquet")).where("not quality.base_failed").join(labels, "doc_id")
    kept = {r[0]: r[1] for r in judged.groupBy("label").agg(F.avg(F.col("quality.kept").cast("int"))).collect()}
    assert kept[1] > 0.995 and kept[0] < 0.3


def test_junk_is_rejected_in_every_language(spark):
    # Made-up prose, and made-up junk of symbols and digits, under tags without a word list and in other spellings.
    junk = " ".join(f"#{i}$%&|{i * i}<>" for i in range(80))
    rows = [(i, prose(i, 80), tag) for i, tag in enumerate(["it", "it-IT", "EN", "en-US"] * 60)]
    docs = spark.createDataFrame([*rows, *((1000 + i, junk, tag) for i, tag in enumerate(["it", "IT", "EN", "en-US"]))],
                                 "doc_id long, text string, lang string")
    judged = score_quality(docs).select("doc_id", "quality.*").collect()
    assert not any(r.base_failed for r in judged)
    assert all(r.kept == (r.doc_id < 1000) for r in judged)


def test_verdicts_do_not_hang_on_how_many_documents_a_language_has(spark):
    # Made-up junk beside 3, 99 or 100 made-up texts of one language; and languages of one text or two, one of them junk.
    junk = " ".join(f"#{i}$%&|{i * i}<>" for i in range(80))
    english = [(i, prose(i, 80), "en") for i in range(20)]
    for others in (3, 98, 99, 100):
        rows = [*english, *((100 + i, prose(i, 80), "it") for i in range(others)), (1000, junk, "it"),
                (300, prose(300, 80), "nl"), (301, prose(301, 80), "pt"), (302, prose(302, 80), "not a language")]
        judged = score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).select("doc_id", "quality.kept").collect()
        assert {r.doc_id for r in judged if not r.kept} == {1000}


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(i, prose(i, 40 + i % 50), [None, "a", "b", "c"][i % 4 if i % 9 else 1]) for i in range(2000)],
                                 "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    rows = data_mixing.mix_sources(docs).collect()
    taken, targets = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - t) < 0.03 * t for s, t in targets.items())
    assert sorted(map(repr, rows)) == sorted(map(repr, data_mixing.mix_sources(docs.repartition(7)).collect()))
    assert data_mixing.target_sizes([100, 100, 10]) == pytest.approx([60, 120, 30])
    assert data_mixing.mix_sources(corpus(spark)).count() == 17 and data_mixing.mix_sources(empty(spark)).count() == 0


def test_small_sources_get_their_share_too(spark):
    sizes = {"a": 40, "b": 20, "c": 9000, None: 50000}
    docs = spark.createDataFrame([(i, prose(i, n), s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    for some in (docs, docs.where("doc_id < 2")):
        assert all(abs(r.taken - r.target) <= max(3, 0.03 * r.target) for r in data_mixing.mix_sources(some).collect())


def test_scores_follow_counts_in_other_documents(spark):
    docs = corpus(spark)
    texts = [words(t) for _, t in rows_of(docs)]

    def grams(own: list[str]) -> Counter:
        return Counter(tuple(own[i:i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))

    every, total, expected = sum(map(grams, texts), Counter()), sum(map(len, texts)), []
    for own in texts:
        mine, score = grams(own), 0.0
        for i in range(len(own)):
            s = max(every[own[i],] - mine[own[i],], 1) / max(total - len(own), 1)
            for n in (2, 3):
                if i >= n - 1:
                    gram = tuple(own[i - n + 1:i + 1])
                    seen = every[gram] - mine[gram]
                    s = seen / (every[gram[:-1]] - mine[gram[:-1]]) if seen else 0.4 * s
            score += math.log(s)
        expected.append(score)
    assert sorted(r.log_score for r in score_texts(docs).collect()) == pytest.approx(sorted(expected))
    assert score_texts(empty(spark)).count() == 0


def test_fingerprints_tell_how_much_is_shared(spark):
    one, other = prose(1, 400), prose(2, 400)
    mark = fingerprints.fingerprint
    assert fingerprints.likeness_of(mark(one), mark(one)) == 1 and mark(None) == mark("")
    assert 0.4 < fingerprints.likeness_of(mark(one), mark(one[:len(one) // 2] + other[:len(one) // 2])) < 0.6
    assert fingerprints.likeness_of(mark(one), mark(other)) < 0.1
    assert fingerprints.likeness_of(mark(one), mark("new " + one)) > 0.9
    a, b = fingerprints.PrefixHashes(b"hello world abc"), fingerprints.PrefixHashes(b"xx world abd")
    assert a.common_extension(5, b, 2) == 9
    assert fingerprints.fingerprint_texts(corpus(spark), mark="text").where("mark is null").count() == 0


def test_fingerprints_see_past_edits():
    mark, like = fingerprints.fingerprint, fingerprints.likeness_of
    own = prose(1, 1005).split()
    ends = mark(" ".join(["first", *own[1:-1], "last"]))
    scattered = mark(" ".join("edited" if i % 100 == 50 else w for i, w in enumerate(own)))
    dense = mark(" ".join("edited" if i % 20 == 10 else w for i, w in enumerate(own)))
    moved = mark(" ".join(own[500:] + own[:500]))
    one = mark(" ".join(own))
    assert like(one, ends) > 0.85 and like(one, scattered) > 0.75 and like(one, dense) > 0.4 and like(one, moved) > 0.85
    assert all(like(one, x) == like(x, one) for x in (ends, scattered, dense, moved))
    # A part of a longer text, repeated characters, and short texts.
    assert 0.2 < like(one, mark(" ".join(own[300:600]))) < 0.32
    assert like(mark("x" * 3000), mark("x" * 2900 + "y")) > 0.9
    assert like(mark("a short line"), mark("a short lime")) > 0.5 and like(mark("a short line"), mark("nothing alike")) < 0.2


def test_pipeline_stages_keep_columns_and_take_effect(spark):
    for docs in (empty(spark), corpus(spark)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.materialize(stage(spark, docs, ""), "test_stage")
            assert docs.columns == columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").where("not decodes").count() == 0
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, corpus(spark), "")
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and not {1, 2, 9} & set(ids) and {0, 5, 6, 7, 8} <= set(ids)
    text = [r.text for r in corpus_pipeline.mask_personal_data(spark, corpus(spark), "").where("doc_id = 13").collect()]
    assert text == ["mail <email> or <phone>, <card>"]


def test_hashes_sort_stably_also_where_only_their_last_bits_differ():
    random = np.random.default_rng(5)
    for keys in (random.integers(0, 2**64, 5000, np.uint64), random.integers(0, 9, 5000).astype(np.uint64),
                 random.integers(0, 40, 5000).astype(np.uint64) << np.uint64(8), np.empty(0, np.uint64), np.ones(1, np.uint64)):
        assert (sorting_order(keys) == np.argsort(keys, kind="stable")).all()


def test_tokens_left_count_repeated_documents_both_ways(spark):
    rows = [(1, "a", "en", [5, 6]), (1, "a", "en", [5, 6]), (2, "a", "en", [7]), (3, None, "en", []), (4, None, None, None), (4, None, None, None)]
    encoded = spark.createDataFrame(rows, "doc_id long, source string, lang string, token_ids array<int>").withColumn("size", F.lit("x"))
    got = {(r.source, r.lang): (r.documents, r.texts, r.tokens, r.unique_tokens) for r in corpus_pipeline.count_tokens_left(encoded).collect()}
    assert got == {("a", "en"): (2, 3, 5, 3), (None, "en"): (1, 1, 0, 0), (None, None): (1, 2, 0, 0)}
    assert corpus_pipeline.count_tokens_left(encoded.limit(0)).count() == 0


def test_texts_are_not_shuffled_to_keep_one_of_near_duplicates(spark):
    # Made-up texts: two near copies, one other and one without an id.
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "end"])), (3, "another text of only a few words"), (None, " ".join(words))]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
