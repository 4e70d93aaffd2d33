"""Vector search against brute force, archive audits against planted damage, and the whole pipeline."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessitura.llm import fixity, inner_product_search, vector_search


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 24))
    points[100:160] = points[100]  # many copies: ties go to the smaller id
    bad = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0]]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000 + i, b) for i, b in enumerate(bad)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    for q in range(0, 600, 20):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [g[1] for g in got] == want
        assert np.allclose([g[2] for g in got], distance[want])
    assert len(found) == 30 * 5


def test_codes_spare_most_exact_comparisons():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(20_000, 128))
    points /= np.linalg.norm(points, axis=1)[:, None]
    rotation = vector_search.Rotation.around(points.mean(axis=0))
    codes = vector_search.Codes(np.arange(len(points)), points, rotation)
    hits = compared = 0
    for query in range(0, 20_000, 400):
        distance = ((points - points[query]) ** 2).sum(axis=1)
        ids, _, exact = codes.nearest(query, points[query], rotation.turn(points[query]), 10)
        hits += len(set(ids) & set(np.argsort(distance)[1:11]))
        compared += exact
    assert hits >= 0.98 * 500
    assert compared < 0.25 * 50 * len(points)


def test_fewer_rows_than_neighbours(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], schema)
    assert [r["vec_id"] for r in vector_search.nearest_neighbours(few, F.col("vec_id") == 0).collect()] == [1]
    assert vector_search.nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def test_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_product_search, "SHARD_ROWS", 150)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(900, 16)) * 0.2
    points[200:420] = points[200]  # many copies: ties go to the smaller id
    points[500] = 0
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [rows[40], rows[41], (None, [9.0] * 16), (1000, None), (1020, [None] + [9.0] * 15), (1040, [float("inf")] * 16)]
    rows += [(1060, [0.5] * 3), (1080, [])]  # filled up with zeros
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("shard", F.lit("x"))
    found = inner_product_search.highest_inner_products(vectors, F.col("vec_id") % 20 == 0, k=7).collect()

    ids = np.array([*range(900), 1060, 1080])
    whole = np.floor(np.vstack([points, [0.5] * 3 + [0] * 13, [0] * 16]) * 1024).astype(np.int64)
    want = set()
    for query in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:7]
        want |= {(ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)}
    assert len(found) == len(want)
    assert {tuple(r) for r in found} == want


def test_inner_products_of_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, -1.0])], schema)
    found = inner_product_search.highest_inner_products(few, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 0)]
    assert inner_product_search.highest_inner_products(few.limit(0), F.lit(True)).count() == 0


def test_audit_finds_exactly_the_damage(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 64)
    monkeypatch.setattr(fixity, "FAN_OUT", 2)
    schema = "archive string, offset long, record string"
    rows = [(f"a{i % 3}", i * 10, f"record {i}") for i in range(200)] + [("a0", None, "x"), ("a1", 10, None), (None, 0, "y")]
    damaged = [("a0", 30, "changed") if r[1] == 30 else r for r in rows if r[1] != 50] + [("a9", 0, "new"), rows[7]]
    found = fixity.audit(spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)).collect()
    assert sorted((r["archive"], r["offset"], r["damage"]) for r in found) == [
        ("a0", 30, "altered"), ("a2", 50, "missing"), ("a9", 0, "extra"),
    ]
    same = spark.createDataFrame(rows, schema)
    assert fixity.audit(same, same).count() == 0
    assert fixity.audit(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0


def test_decontamination_keeps_columns_of_any_name(spark, odd_dir):
    import corpus_pipeline

    (passage,) = spark.read.parquet(f"{odd_dir}/benchmark.parquet").filter("length(text) > 200").select("text").head(1)[0]
    rows = [(1, "Clean words.", "en", "a", 12, "mine", 7), (2, f"Before. {passage} After.", "en", "a", 0, "yours", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, items string, n_words int")
    one, two = sorted(corpus_pipeline.remove_benchmark_passages(spark, docs, odd_dir).collect())
    assert tuple(one) == rows[0]
    assert two["items"] == "yours" and two["n_words"] == 8 and passage not in two["text"] and two["n_chars"] == len(two["text"])


def test_pipeline_on_odd_documents(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir)
    assert 0 < out.count() < docs.count()
    assert out.join(docs, "doc_id", "left_anti").count() == 0
    assert out.filter("n_tokens * 4 <> length(token_ids)").count() == 0
