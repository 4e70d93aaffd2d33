"""Ranked search for the documents that share the most telling terms with each query text.

Documents are kept in shards, with a list of documents and counts for every query term.  For
one query, the presence of its terms is a bitmap per term; turned on their side, these
bitmaps give each document the mask of the terms that it holds.  Documents with equal masks
form a group, whose best possible score follows from the mask.  Groups are scored from the
highest such bound down, until no group left can reach the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tessitura.llm.terms import WORDS_AND_NUMBERS, count_terms
from tessitura.session import materialize

#: Documents in one shard, at most.
SHARD_DOCS = 16_384
#: Query terms sent to the executors at once, repeats between queries included.
BLOCK_TERMS = 2_000_000
#: A document's part of a term's weight is counted in millionths.
PART_UNIT = 1_000_000_000

SHARD_SCHEMA = "ids binary, sizes binary, terms binary, ends binary, docs binary, counts binary"


@dataclass
class Queries:
    """A block of queries: each one's terms, as positions in the vocabulary, with their repeats."""

    ids: list[int]
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """All queries that have an id and terms, a bounded number at a time.  Repeated rows count once."""
    block, size = Queries([], {}, [], []), 0
    rows = queries.select(id_col, F.col(text_col).cast("binary")).dropna().distinct()
    for query_id, text in rows.toLocalIterator():
        counts = count_terms(bytes(text), WORDS_AND_NUMBERS)
        if not counts:
            continue
        block.ids.append(query_id)
        block.terms.append(np.array([block.vocabulary.setdefault(t, len(block.vocabulary)) for t in counts]))
        block.repeats.append(np.array(list(counts.values())))
        size += len(counts)
        if size >= BLOCK_TERMS:
            yield block
            block, size = Queries([], {}, [], []), 0
    if block.ids:
        yield block


def _shards(vocabulary):
    """Document ids, lengths in terms, and the documents and counts of each query term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SHARD_DOCS) for b in batches for i in range(0, b.num_rows, SHARD_DOCS)):
            known, sizes, held = vocabulary.value, [], []
            for doc, text in enumerate(pc.cast(batch.column(1), pa.binary())):
                counts = count_terms(text.as_py(), WORDS_AND_NUMBERS)
                sizes.append(counts.total())
                held.extend((known[t], doc, n) for t, n in counts.items() if t in known)
            postings = np.array(held, dtype=np.int64).reshape(-1, 3)
            postings = postings[np.lexsort((postings[:, 1], postings[:, 0]))]
            terms, starts = np.unique(postings[:, 0], return_index=True)
            columns = [
                batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64),
                np.array(sizes, dtype=np.int64),
                terms,
                np.append(starts[1:], len(postings)),
                postings[:, 1].astype(np.uint16),
                postings[:, 2].astype(np.uint32),
            ]
            names = [field.split()[0] for field in SHARD_SCHEMA.split(", ")]
            yield pa.record_batch({n: pa.array([c.tobytes()], pa.binary()) for n, c in zip(names, columns)})

    return run


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each query term; under term -1 the documents with terms, under -2 all terms."""
    totals: dict[int, int] = {-1: 0, -2: 0}
    for batch in batches:
        for row in batch.to_pylist():
            sizes, terms, ends = (np.frombuffer(row[c], dtype=np.int64) for c in ("sizes", "terms", "ends"))
            totals[-1] += int(np.count_nonzero(sizes))
            totals[-2] += int(sizes.sum())
            for term, n in zip(terms.tolist(), np.diff(ends, prepend=0).tolist()):
                totals[term] = totals.get(term, 0) + n
    yield pa.record_batch({"term": pa.array(totals, pa.int64()), "n": pa.array(totals.values(), pa.int64())})


def _by_mask(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each document, by the mask of the terms that it holds, and one document of each group.

    ``bitmaps`` has a row of 0 and 1 for each term.
    """
    n_terms, n_docs = bitmaps.shape
    packed = np.zeros((n_docs, -(-n_terms // 64) * 8), dtype=np.uint8)
    packed[:, : -(-n_terms // 8)] = np.packbits(bitmaps, axis=0).T
    words = packed.view(np.uint64).T
    _, member, group = np.unique(words[0], return_index=True, return_inverse=True)
    for word in words[1:]:
        part = np.unique(word, return_inverse=True)[1]
        _, member, group = np.unique(group * n_docs + part, return_index=True, return_inverse=True)
    return group, member


class Shard:
    """One shard with the parts that its documents earn of each term's weight."""

    def __init__(self, row: dict[str, bytes], n_docs: int, n_terms: int):
        self.ids, sizes, self.terms, ends = (
            np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "sizes", "terms", "ends")
        )
        docs = np.frombuffer(row["docs"], dtype=np.uint16).astype(np.int64)
        counts = np.frombuffer(row["counts"], dtype=np.uint32).astype(np.int64)
        length = 75 + 25 * sizes * n_docs // max(1, n_terms)
        parts = PART_UNIT * counts // (1000 * counts + 12 * length[docs])
        self.docs, self.parts = np.split(docs, ends[:-1]), np.split(parts, ends[:-1])
        self.most = np.maximum.reduceat(parts, np.append(0, ends[:-1])) if len(self.terms) else np.zeros(0, np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int):
        """The ``k`` best ``(scores, ids)`` of this shard and ``best``, for terms with these weights."""
        at = np.searchsorted(self.terms, terms)
        here = np.flatnonzero(at < len(self.terms))
        here = here[self.terms[at[here]] == terms[here]]
        here = here[weights[here] > 0]
        if not len(here):
            return best
        at, weights = at[here], weights[here]
        docs = [self.docs[i] for i in at]
        bitmaps = np.zeros((len(at), len(self.ids)), dtype=np.uint8)
        for bitmap, rows in zip(bitmaps, docs):
            bitmap[rows] = 1
        group, member = _by_mask(bitmaps)
        limits = ((weights * self.most[at]) @ bitmaps[:, member])[group]
        # Documents of one group after another, the most promising group first.
        order = np.lexsort((group, -limits))[: np.count_nonzero(limits)]
        limits = limits[order]
        start = 0
        while start < len(order):
            least = best[0][k - 1] if len(best[0]) >= k else 1
            if limits[start] < least:
                break
            # Whole groups, more of them each time.
            end = int(np.searchsorted(-limits, -limits[min(len(order) - 1, 2 * start + 4 * k)], side="right"))
            end = min(end, int(np.searchsorted(-limits, -least, side="right")))
            chosen = np.sort(order[start:end])
            scores = np.zeros(len(chosen), dtype=np.int64)
            for rows, parts, weight in zip(docs, (self.parts[i] for i in at), weights):
                place = np.searchsorted(rows, chosen)
                hit = np.flatnonzero(rows[np.minimum(place, len(rows) - 1)] == chosen)
                scores[hit] += weight * parts[place[hit]]
            scores, ids = np.append(best[0], scores), np.append(best[1], self.ids[chosen])
            first = np.lexsort((ids, -scores))[:k]
            best = scores[first], ids[first]
            start = end
        return best


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_docs, n_terms = shared.value
        nothing = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        best = [nothing] * len(queries.ids)
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.slice(i, 1).to_pylist()[0], n_docs, n_terms)
                for q, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
                    best[q] = shard.search(terms, repeats * weights[terms], best[q], k)
        positive = [(ids[scores > 0], scores[scores > 0]) for scores, ids in best]
        yield pa.record_batch(
            {
                "query": np.repeat(np.arange(len(best)), [len(ids) for ids, _ in positive]),
                "id": np.concatenate([ids for ids, _ in positive]),
                "score": np.concatenate([scores for _, scores in positive]),
            }
        )

    return run


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """``(query id, rank, document id, score)``: the ``k`` documents with the highest scores above 0.

    Terms are lower-cased runs of letters, digits and non-ASCII characters in whole texts.  A
    rare term weighs more than a common one, and a document earns a larger part of the weight
    the more often it holds the term for its length.  Equal scores rank by document id.

    Documents without id are left out; null and blank texts have no terms and are never
    found.  Repeated documents each have their own rank.  Queries without id or without
    terms find nothing, and equal query rows count once; an id with several texts gets a
    list for each text.  Queries reach the executors in blocks of bounded size, each of
    which reads the documents once.
    """
    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint"), text_col)
    context = docs.sparkSession.sparkContext
    schema = StructType(
        [
            StructField(query_id_col, queries.schema[query_id_col].dataType),
            StructField("rank", IntegerType()),
            StructField(id_col, LongType()),
            StructField("score", LongType()),
        ]
    )
    result = docs.sparkSession.createDataFrame([], schema)
    for block in query_blocks(queries, query_id_col, query_text_col):
        vocabulary = context.broadcast(block.vocabulary)
        shards = materialize(docs.mapInArrow(_shards(vocabulary), SHARD_SCHEMA))
        counts = shards.select("sizes", "terms", "ends").mapInArrow(_statistics, "term bigint, n bigint")
        # One row for each query term of the block.
        totals = {r["term"]: r["n"] for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n_docs, n_terms = totals.get(-1, 0), totals.get(-2, 0)
        weights = np.array(
            [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(block.vocabulary))]
        )
        shared = context.broadcast((block, weights, n_docs, n_terms))
        found = shards.mapInArrow(_search(shared, k), "query bigint, id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            list(enumerate(block.ids)), StructType([StructField("query", LongType()), schema[query_id_col]])
        )
        best = best.join(F.broadcast(names), "query")
        result = result.union(materialize(best.select(query_id_col, "rank", F.col("id").alias(id_col), "score")))
    return result
