"""Operators on the terms of texts, against plain Python on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tessitura.llm import lexical_search, terms
from tessitura.llm.source_divergence import source_divergence


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def slow_terms(text: str | None, digits: bool = False) -> list[str]:
    kept = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+" if digits else r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
    return re.findall(kept, lower(text or ""))


def test_terms_of_long_and_odd_texts(monkeypatch):
    monkeypatch.setattr(terms, "CHUNK", 7)
    for text in [None, "", " .,;", "ÄB cD9x", "a" * 50, "It's 3 o'clock\x00now here\x85", "ab, " * 30]:
        for table, digits in ((terms.WORDS, False), (terms.WORDS_AND_NUMBERS, True)):
            found = terms.count_terms(text and text.encode(), table)
            assert {t.decode(): n for t, n in found.items()} == Counter(slow_terms(text, digits))


# Differences between sources


def slow_divergence(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    rows = [tuple(v or "" for v in row) for row in rows]
    found = set()
    for lang in {row[0] for row in rows}:
        docs = [(source, Counter(slow_terms(text))) for where, source, text in rows if where == lang]
        in_docs = Counter(term for _, counts in docs for term in counts)
        kept = [term for term, n in in_docs.items() if n >= min_documents]

        def shares(counts: Counter) -> dict[str, int]:
            size = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // size for t in kept}

        total = {s: sum((c for source, c in docs if source == s), Counter()) for s in {source for source, _ in docs}}
        share = {s: shares(counts) for s, counts in total.items()}
        usual = shares(sum(total.values(), Counter()))
        for s in total:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in total if o != s]
            more = [(usual[t] - share[s][t], t) for t in kept if total[s][t] and share[s][t] > usual[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                found |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(values, 1)}
    return found


def test_source_divergence_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr("tessitura.llm.source_divergence.HELD_COUNTS", 50)
    rng = random.Random(3)
    words = ["a", "The", "the", "été", "x1y", "日本", *(f"w{c}" for c in "abcdefghijklmnop")]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(60)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s0", "s1", "s2", "", None]), rng.choice(texts)) for _ in range(300)]
    rows += [("en", "s1", "copied text a a")] * 150 + [("fr", "only", "rare words"), ("fr", "blank", None), ("en", "blank", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS digest", "2 AS n")
    got = [tuple(r) for r in source_divergence(docs, min_documents=12, top_terms=6).collect()]
    assert len(got) == len(set(got))
    assert set(got) == slow_divergence(rows, 12, 6)
    assert source_divergence(docs.limit(0)).count() == 0


# Ranked search


def slow_ranks(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(doc, Counter(slow_terms(text, digits=True))) for doc, text in docs if doc is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    in_docs = Counter(term for _, c in counts for term in c)
    found = set()
    for item, text in set(items):
        ranked = []
        for doc, c in counts:
            length = 75 + 25 * c.total() * n_docs // n_terms
            score = 0
            for term in slow_terms(text, digits=True):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 12 * length))
            if score > 0:
                ranked.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:k], 1)}
    return found


def test_ranked_search_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", 37)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 300)  # several blocks
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    usual = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(words, usual, k=rng.randrange(1, 60))) for _ in range(400)]
    docs = list(enumerate(texts)) + [(1000 + i, texts[0]) for i in range(40)] + [(None, "w1"), (2000, None), (2001, "")]
    docs.append((2002, "W250. " * 3_000))
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(12)]
    items += [(20, " ".join(words)), (21, "W1 w1, w2"), (22, "unknown"), (23, None), (24, "--"), (None, "w1"), items[0]]
    found = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id"),
        spark.createDataFrame(items, "item_id int, text string"),
        k=15,
    ).collect()
    want = slow_ranks(docs, [i for i in items if i[0] is not None], 15)
    assert len(found) == len(want)
    assert {tuple(r) for r in found} == want


def test_ranked_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a")], none.schema)
    assert [lexical_search.rank_documents(a, b).count() for a, b in ((none, some), (some, none), (some, some))] == [0, 0, 1]
