"""The corpus operators applied to the standard tables of a data folder.

Each function takes ``(spark, base_dir)`` and reads whole tables from
``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm import (
    bpe,
    decontaminate,
    inner_product_search,
    lexical_search,
    main_text,
    personal_data,
    quality,
    simhash,
    source_divergence,
    url_filter,
    vector_search,
)

VOCABULARY = "word_bpe_49k.json"

BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]
#: Start tags of advert blocks.  Hosts with such blocks on most of their pages are unwanted.
ADVERT_BLOCK = r"""(?i)<\w+[^>]*\sclass=["']?ad["'\s>]"""


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds emails, IP addresses, card and phone numbers, by kind and position.

    ``spans`` also has what learned contexts add; the counts and the digest cover fixed formats.
    """
    found = personal_data.find_personal_data(read(spark, base_dir, "documents"))
    kinds = [kind for kind, *_ in personal_data.KINDS]

    def listed(spans: Column) -> Column:
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(texts, ",")

    def of_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    both = F.concat("base", "learned")
    ordered = F.concat(*(F.array_sort(of_kind(both, k), lambda a, b: a["start"] - b["start"]) for k in kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kind(F.col("base"), k)).cast("bigint").alias(f"n_{k}") for k in kinds),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(ordered).alias("spans"),
        F.size("learned").cast("bigint").alias("n_learned"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def article_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, base_dir, "pages")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return vector_search.nearest_neighbours(read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    model = bpe.load(spark, tokenizer_file())
    docs = read(spark, base_dir, "documents").select("doc_id", bpe.encode(model, F.col("text")).alias("ids"))
    return docs.withColumn("decoded", bpe.decode(model, F.col("ids"))).select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def advert_hosts(pages: DataFrame) -> DataFrame:
    """Hosts that show advert blocks on more than half of their pages."""
    shows = F.coalesce(F.col("html").rlike(ADVERT_BLOCK), F.lit(False)).cast("int")
    hosts = pages.groupBy(url_filter.url_host(F.col("url")).alias("host")).agg(F.avg(shows).alias("share"))
    return hosts.filter("host <> '' and share > 0.5").select("host")


def url_verdicts(spark: SparkSession, base_dir: str, listed_hosts: DataFrame | None = None) -> DataFrame:
    """Whether each page's url is blocked or allowed, and the rule that says so.

    Where no rule fits, hosts in ``listed_hosts`` are blocked, by default those full of adverts.
    """
    pages = read(spark, base_dir, "pages")
    listed = advert_hosts(pages) if listed_hosts is None else listed_hosts
    return url_filter.judge_urls(pages.select("page_id", "url"), BLOCKED_URLS, ALLOWED_URLS, listed).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    found = decontaminate.find_passages(
        read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"), keep=["doc_id"]
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end_word"] - s["first_word"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels are never learned."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model of ``docs``, learned from the labels that aren't held out."""
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(quality.with_labels(docs.select("doc_id", "text"), known))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read(spark, base_dir, "documents")
    model = fit_quality(docs, read(spark, base_dir, "labels"))
    scored = docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def highest_inner_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten other vectors with the highest integer inner product for every hundredth vector."""
    return inner_product_search.highest_inner_products(read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that rank highest for the terms of each benchmark item."""
    return lexical_search.rank_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.source_divergence(read(spark, base_dir, "documents"))
