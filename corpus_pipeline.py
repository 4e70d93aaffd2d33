"""From raw documents to token ids for language-model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is all that the stage before
kept and ``sf_dir`` the folder with the other tables, and returns a DataFrame.  All but the
last return the columns of ``documents``.  :func:`run` writes every stage's result as
Parquet to the shared folder and reads it back as the next one's input, so that a lost
executor costs at most one stage.

Null texts count as empty throughout.  An empty ``documents`` table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm import bpe, decontaminate, personal_data, quality, simhash
from tessitura.llm.corpus_queries import fit_quality, read, tokenizer_file
from tessitura.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, doesn't reject."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(model, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows that share an id stand and fall together; rows without an id stay.
    """
    groups = simhash.near_duplicates(docs)
    copies = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that also stand in ``benchmark``."""
    # Columns of any name pass through, also those that the search itself adds.
    passing = {c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text", "n_chars")}
    found = decontaminate.find_passages(docs.withColumnsRenamed(passing), read(spark, sf_dir, "benchmark"))
    clean = decontaminate.without_passages(F.col("text"), F.col("spans"))
    found = found.withColumn("text", clean).withColumn("n_chars", F.length("text").cast("bigint"))
    return found.select(*(F.col(passing.get(c, c)).alias(c) for c in docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal identifiers replaced by their kind."""
    clean = personal_data.redact_documents(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    model = bpe.load(spark, tokenizer_file())
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(model, F.col("text")).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.floor(F.length("token_ids") / 4))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", redact_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return the encoded documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
