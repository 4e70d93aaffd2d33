"""How far the sources of a corpus differ in the words that they use, per language.

Copies of a text are collapsed first: each distinct text of a language is split into terms
once, and counts for every source as often as that source holds it.  Sources are then
compared over the terms that they do use; terms that a source lacks all have the same
share there, so they are settled by arithmetic.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessitura.llm.terms import WORDS, count_terms
from tessitura.session import scratch_path

#: Documents of a language that a term must stand in to be compared.
MIN_DOCUMENTS = 30
#: Terms listed for each source.
TOP_TERMS = 50
#: Shares are counted in parts of this, after adding PRIOR occurrences of every term.
UNIT = 1_000_000_000
PRIOR = 5
#: (source, term) counts that a task holds before it hands them on.
HELD_COUNTS = 400_000


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``(lang, text, sources)``: every text of a language once, with its number of copies by source.

    Texts are matched by digest, so that only one copy from each task is shuffled.
    """
    keyed = docs.withColumn("digest", F.sha2("text", 256))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    # One entry a source, however many copies there are.
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(sources, ["lang", "digest"]).select("lang", "text", "sources")


def _weighted_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over many texts."""
    held: dict[tuple[str, str], dict[bytes, list[int]]] = defaultdict(dict)
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in held.items():
            occurrences, documents = zip(*counts.values()) if counts else ((), ())
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * len(counts), pa.string()),
                    "source": pa.array([source] * len(counts), pa.string()),
                    "term": pa.array(counts, pa.binary()).cast(pa.string()),
                    "n": pa.array(occurrences, pa.int64()),
                    "docs": pa.array(documents, pa.int64()),
                }
            )
        held.clear()

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("sources")
        for i, text in enumerate(pc.cast(batch.column("text"), pa.binary())):
            terms = count_terms(text.as_py(), WORDS)
            for copies in sources[i].as_py():
                counts, times = held[langs[i], copies["source"]], copies["n"]
                size -= len(counts)
                for term, n in terms.items():
                    if term in counts:
                        counts[term][0] += n * times
                        counts[term][1] += times
                    else:
                        counts[term] = [n * times, times]
                size += len(counts)
            if size > HELD_COUNTS:
                yield from flush()
                size = 0
    yield from flush()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, term, n, counts)`` for the terms in at least ``min_documents`` documents of a language.

    ``counts`` has an entry for each source that uses the term.
    """
    schema = "lang string, source string, term string, n bigint, docs bigint"
    counted = distinct_texts(docs).mapInArrow(_weighted_counts, schema)
    # Tasks hand on sums, so the commonest term has a few rows from each task.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    summed = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return summed.filter(F.col("docs") >= min_documents).drop("docs")


def _share(n: Column, size: Column) -> Column:
    """Share of a term in parts of UNIT, at least 1.  Decimals keep it exact for any count."""
    parts = (n + PRIOR).cast("decimal(20,0)") * F.lit(UNIT)
    return F.call_function("div", parts, size) + 1


def _stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder and read back, so that Spark knows its size."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _languages(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``(lang, n_terms, size, sources)``: smoothed sizes of each language and, by name, of its sources.

    ``absent`` is the share of a term that the source lacks, 0 where there are no terms.
    """
    known = counts.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("n_lang"))
    sizes = counts.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(known, "lang", "left")
    size = F.nullif(F.coalesce("n", F.lit(0)) + PRIOR * F.col("n_terms"), F.lit(0))
    groups = groups.select("lang", "source", "n_terms", "n_lang", size.alias("size"))
    absent = F.coalesce(_share(F.lit(0), F.col("size")), F.lit(0)).alias("absent")
    return groups.groupBy("lang").agg(
        F.coalesce(F.first("n_terms"), F.lit(0)).alias("n_terms"),
        F.first(F.col("n_lang") + PRIOR * F.col("n_terms")).alias("size"),
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("size", absent)))).alias("sources"),
    )


def _pair_values(langs: DataFrame, shares: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: summed share differences of every two sources, both ways round.

    The sum starts as if both sources lacked every term.  The terms of each source are then
    put right by distinct share, and the terms that both have, one by one.
    """
    sources = langs.select("lang", "n_terms", F.explode("sources").alias("source", "of"))
    a = sources.select("lang", "n_terms", "source", F.col("of.absent").alias("a0"))
    b = sources.select("lang", F.col("source").alias("item"), F.col("of.absent").alias("b0"))
    none = F.abs(F.col("a0") - F.col("b0"))
    pairs = a.join(b, "lang").filter("source <> item")
    lacking = pairs.filter("source < item").select("lang", "source", "item", (F.col("n_terms") * none).alias("value"))

    by_share = shares.select("lang", F.inline("shares")).groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    one_sided = (F.abs(F.col("share") - F.col("b0")) - none) * F.col("n")
    own = pairs.join(by_share, ["lang", "source"]).select(
        "lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"), one_sided.alias("value")
    )

    first = shares.select("lang", "shares", F.inline("shares").alias("source", "a", "a0"))
    later = F.filter("shares", lambda s: s["source"] > F.col("source"))
    both = F.abs(F.col("a") - F.col("b")) - F.abs(F.col("a") - F.col("b0")) - F.abs(F.col("a0") - F.col("b")) + none
    common = first.select("lang", "source", "a", "a0", F.inline(later).alias("item", "b", "b0"))
    common = common.select("lang", "source", "item", both.alias("value"))

    summed = lacking.union(own).union(common).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return summed.union(summed.select("lang", "item", "source", "value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of a language differs from the others.

    Part ``pair`` ranks all other sources of the language by the summed difference of their
    term shares.  Part ``term`` lists the ``top_terms`` terms that the source uses more than
    the language as a whole.  Terms in fewer than ``min_documents`` documents of a language
    don't count; copies of a text count each time.  Equal values rank by ``item``.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls there count as empty, and other
    columns are ignored.  A source without terms still has its pairs, all of value 0 where the
    language has no terms to compare.  Empty ``docs`` give an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = _stored(term_counts(docs, min_documents), "term-counts")
    langs = _stored(_languages(docs, counts), "source-sizes")

    def share(count: Column) -> Column:
        source = F.col("sources")[count["source"]]
        return F.struct(count["source"].alias("source"), _share(count["n"], source["size"]).alias("share"), source["absent"].alias("absent"))

    shares = counts.join(langs, "lang").select(
        "lang", "term", _share(F.col("n"), F.col("size")).alias("usual"), F.transform("counts", share).alias("shares")
    )
    shares = _stored(shares, "term-shares")
    pairs = _pair_values(langs, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = shares.select("lang", F.col("term").alias("item"), "usual", F.inline("shares")).filter("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), "item", (F.col("share") - F.col("usual")).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].union(ranked[1].filter(F.col("rank") <= top_terms))
