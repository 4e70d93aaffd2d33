"""The corpus queries' columns and digests, against plain Python over small tables made up for the tests."""

from __future__ import annotations

import hashlib
import re
import struct

import pytest
import tokenizers
import xxhash

from tessitura.llm import corpus_queries

TEXTS = [
    "Write to Ann.Lee@mail.example or 10.0.0.1 now", "card 4111 1111 1111 1111, call +49 (30) 123456", None, "", "Ünï cöde  日本 x",
    "the quick brown fox jumps over the lazy dog while it rains in the old town", "The QUICK brown fox jumps over the lazy dog while it rains!",
    "one two", "one two",
]
ITEMS = ["quick brown fox jumps over the lazy dog while it rains", "one two", "nothing of this stands anywhere at all in there"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))

    def store(name: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    sources = [("en", f"s{i % 2}") for i in range(len(TEXTS))]
    store("documents", [(i, t, *s) for i, (t, s) in enumerate(zip(TEXTS, sources))], "doc_id long, text string, lang string, source string")
    store("benchmark", list(enumerate(ITEMS)), "item_id long, text string")
    urls = [
        "https://a.example.NET/en/x?q", "http://example.net/de", "http://www.example.com/de/1", "http://example.com/fr/", "http://b.org/fr/",
        None, "no scheme", "http://casino.example.org/#top",
    ]
    adverts = {7: '<div id=x class="ad">Made-up advert</div>'}
    pages = [(i, u, adverts.get(i, "") + "<article><p>Some text</p></article>" if i else None) for i, u in enumerate(urls)]
    store("pages", pages, "page_id long, url string, html string")
    store("embeddings", [(i * 50, [float(i % 7), 1.0, -i / 8]) for i in range(30)], "vec_id long, embedding array<float>")
    return folder


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_key(rows) -> dict:
    return {r[0]: r.asDict() for r in rows.collect()}


def test_personal_data(spark, corpus):
    found = by_key(corpus_queries.personal_data_spans(spark, corpus))
    want = {0: "email:9:29,ip:33:41", 1: "card:5:24,phone:31:46"}
    for doc in range(len(TEXTS)):
        spans = want.get(doc, "")
        assert (found[doc]["spans"], found[doc]["base_sha256"]) == (spans, sha(spans))
        assert [found[doc][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [spans.count(k) for k in ("email", "ip", "card", "phone")]


def test_near_duplicates(spark, corpus):
    found = by_key(corpus_queries.near_duplicate_groups(spark, corpus))
    assert found[7]["fingerprint"] == f"{xxhash.xxh64(b'one two', seed=42).intdigest():016x}"
    assert found[2]["fingerprint"] == "0" * 16
    assert [found[i]["component_id"] for i in (2, 3, 7, 8)] == [2, 2, 7, 7]


def test_article_texts(spark, corpus):
    found = by_key(corpus_queries.article_texts(spark, corpus))
    assert [(found[i]["text"], found[i]["n_chars"]) for i in (0, 1)] == [("", 0), ("Some text", 9)]


def test_token_digests(spark, corpus):
    library = tokenizers.Tokenizer.from_file(corpus_queries.tokenizer_file())
    library.no_padding()
    library.no_truncation()
    found = by_key(corpus_queries.token_digests(spark, corpus))
    for doc, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = found[doc]
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)))
        assert row["decoded_sha256"] == sha(library.decode(ids, skip_special_tokens=False))


def test_url_verdicts(spark, corpus):
    found = by_key(corpus_queries.url_verdicts(spark, corpus))
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for _, r in sorted(found.items())] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("example.net", "/de", "net/", "block"),
        ("www.example.com", "/de/1", "example.com/de/", "block"),
        ("example.com", "/fr/", None, "allow"),
        ("b.org", "/fr/", "org/fr/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("casino.example.org", "/", None, "block"),
    ]


def test_benchmark_overlap(spark, corpus):
    found = by_key(corpus_queries.benchmark_overlap(spark, corpus))
    hits = {5: (11, "0"), 6: (11, "0"), 7: (2, "1"), 8: (2, "1")}
    for doc, text in enumerate(TEXTS):
        n_hit, items = hits.get(doc, (0, ""))
        n_words = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
        row = found[doc]
        assert (row["n_words"], row["n_hit"], row["contaminated"]) == (n_words, n_hit, n_hit > 0)
        assert (row["n_items"], row["items_sha256"]) == (1 if items else 0, sha(items))


def test_searches(spark, corpus):
    near = corpus_queries.vector_neighbours(spark, corpus)
    best = corpus_queries.highest_inner_products(spark, corpus)
    assert near.columns == best.columns == ["query_id", "rank", "vec_id", "score"]
    assert near.count() == best.count() == 15 * 10
    ranked = corpus_queries.documents_for_items(spark, corpus)
    assert ranked.where("item_id = 1").orderBy("rank").select("rank", "doc_id").collect() == [(1, 7), (2, 8)]
    assert corpus_queries.source_differences(spark, corpus).where("part = 'pair'").count() == 2
