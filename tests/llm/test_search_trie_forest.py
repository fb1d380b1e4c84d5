"""The conversation trie, the lexical search and the MinHash forest against plain statements of their rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimloom.llm.conversation_trie import prefix_trie, subtree_sums
from dimloom.llm.lexical_search import rank_documents
from dimloom.llm.minhash_forest import connecting_links, near_duplicates
from tests.llm.texts import corpus, empty, prose

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def made_up_turns(spark):
    """Conversations invented for this test: shared beginnings, one very long chain, odd rows."""
    rng, rows = random.Random(3), []
    for conv in range(60):
        rows += [(conv, t, "user" if t % 2 == 0 else "assistant", rng.choice("ab") if t else "hello") for t in range(rng.randrange(1, 7))]
    rows += [(99, t, "user", f"line {t}") for t in range(300)]
    rows += [(70, None, None, None), (70, 1, "user", "é🎉"), (71, 0, "", ""), (None, 0, "user", "hello"), (72, 0, "user", "hello"), (72, 0, "user", "hello")]
    return spark.createDataFrame([(*r, "n", 1) for r in rows], TURNS)


def expected_trie(turns, others=()):
    talks = defaultdict(list, {c: [] for c in others})
    for r in turns.collect():
        if r.conv_id is not None:
            talks[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    talks = {c: tuple(t[2:] for t in sorted(own)) for c, own in talks.items()}
    members = defaultdict(list)
    for conv, own in talks.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(conv)
    children, leaves, saved = Counter(s[:-1] for s in members if s), Counter(), Counter()
    for s, own in members.items():
        for d in range(len(s) + 1):
            leaves[s[:d]] += s not in children
            saved[s[:d]] += (len(own) - 1) * len(s[-1][1]) if s else 0
    return sorted((min(own), len(s), min(members[s[:-1]]) if s else -1, len(own), children[s], leaves[s], saved[s],
                   hashlib.sha256(",".join(str(c) for c in sorted(own) if talks[c] == s).encode()).hexdigest())
                  for s, own in members.items())


@pytest.mark.parametrize("task_turns", [20, 100_000])
def test_trie_holds_every_distinct_beginning(spark, task_turns):
    turns = made_up_turns(spark)
    silent = spark.createDataFrame([(5,), (500,), (None,)], "conv_id long")
    got = prefix_trie(turns, silent, task_turns).fillna(-1, "parent_conv_id")
    assert sorted(map(tuple, got.collect())) == expected_trie(turns, [5, 500])


def test_trie_of_nothing_is_empty(spark):
    assert prefix_trie(made_up_turns(spark).limit(0)).count() == 0


def test_subtree_sums_of_random_forests():
    rng = random.Random(1)
    for n in (0, 1, 2, 50, 400):
        for reach in (1, 3, n):
            parents = [rng.randrange(max(-1, i - reach), i) if i else -1 for i in range(n)]
            values = [rng.randrange(100) for _ in range(n)]
            expected = list(values)
            for i in reversed(range(n)):
                if parents[i] >= 0:
                    expected[parents[i]] += expected[i]
            assert subtree_sums(parents, values) == expected


def terms(text: str | None) -> Counter:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def expected_ranks(docs, items, top):
    rows = [(r.doc_id, terms(r.text)) for r in docs.collect()]
    total, held = sum(n.total() for _, n in rows), sum(bool(n) for _, n in rows)
    df, found = Counter(t for _, own in rows for t in own), []
    for item_id, text in {(r.item_id, r.text or "") for r in items.collect()}:
        scores = []
        for doc_id, own in rows:
            m = 25 + 75 * own.total() * held // (total or 1)
            score = sum(n * math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t, n in terms(text).items() if own[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def test_search_ranks_as_scoring_every_document_would(spark, monkeypatch):
    # Many documents made up for this test are equal, or equal in the items' terms only.
    same = [(100 + i, "River stone, river!" if i % 2 else "stone RIVER river") for i in range(40)]
    more = [(200 + i, prose(i, 30)) for i in range(60)] + [(None, "river stone")]
    docs = corpus(spark).unionByName(spark.createDataFrame(same + more, "doc_id long, text string"), allowMissingColumns=True)
    asked = [(1, "river stone"), (2, prose(7, 25)), (3, None), (4, "---"), (5, "日本語 Naïve3 again again"), (1, "river stone"), (6, "nowhere")]
    items = spark.createDataFrame([(*r, "s") for r in asked], "item_id long, text string, score string")
    expected = expected_ranks(docs, items, 7)
    assert sorted(map(tuple, rank_documents(docs, items, 7).collect())) == expected
    monkeypatch.setattr("dimloom.llm.lexical_search.BLOCK_ITEMS", 2)
    monkeypatch.setattr("dimloom.llm.lexical_search._CELLS", 64)
    assert sorted(map(tuple, rank_documents(docs, items, 7).collect())) == expected


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert rank_documents(empty(spark), items).count() == 0
    assert rank_documents(corpus(spark), items.limit(0)).count() == 0


def shingles(text: str | None) -> frozenset:
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()


@pytest.mark.parametrize("task_shingles", [600, 2_000_000])
def test_forest_groups_as_all_pairs_would(spark, task_shingles):
    # Made-up variants of one text: some link to each other, many only to the text itself, some to nothing.
    base = prose(9, 200).split()
    variants = []
    for i in range(120):
        own, rng = list(base), random.Random(i)
        for _ in range(i % 7):
            own[rng.randrange(200)] = f"edit{i}"
        variants.append((100 + i, " ".join(own)))
    docs = corpus(spark).select("doc_id", "text", "size").unionByName(
        spark.createDataFrame([*variants, (None, variants[0][1])], "doc_id long, text string").withColumn("size", F.lit("s")))
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = {r[0]: r[0] for r in rows}
    for a, mine in rows:
        for b, other in rows:
            if None not in (a, b) and mine and other and group[a] != group[b] and 100 * len(mine & other) >= 85 * len(mine | other):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    expected = sorted(((d, len(s), group[d], group[d] in (None, d)) for d, s in rows), key=str)
    assert sorted(map(tuple, near_duplicates(docs, task_shingles=task_shingles).collect()), key=str) == expected


def test_forest_of_nothing_is_empty(spark):
    assert near_duplicates(empty(spark)).count() == 0


def test_connecting_links_leave_no_group_apart():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(80)]
    for percent in (30, 45, 60):
        def groups(pairs):
            group = list(range(len(sets)))
            for a, b in pairs:
                group = [group[a] if g == group[b] else g for g in group]
            return {frozenset(i for i, g in enumerate(group) if g == own) for own in group}

        linked = [(a, b) for a in range(80) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
        assert groups(connecting_links(sets, percent).tolist()) == groups(linked)
