"""Benchmark passages inside training documents, found with an FM-index of each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tessitura.session import materialize

#: Consecutive words of a benchmark item that make a phrase.
WINDOW_WORDS = 10
#: Text of one shard; each shard gets an index of its own.
SHARD_BYTES = 8_000_000
#: Phrases searched in one pass over the documents; further phrases take further passes.
BLOCK_PHRASES = 200_000
#: Every so many positions the suffix array is kept, to locate occurrences.
SAMPLE_EVERY = 8

SPAN_FIELDS = ("first_word", "end_word", "start", "end")
SPAN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in SPAN_FIELDS]))
RESULT_FIELDS = [
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(StructType([StructField(name, LongType()) for name in SPAN_FIELDS]))),
    StructField("items", ArrayType(LongType())),
]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Digits, letters and every byte outside ASCII belong to words.
_WORD = np.zeros(256, dtype=bool)
_WORD[ord("0") : ord("9") + 1] = _WORD[ord("a") : ord("z") + 1] = _WORD[128:] = True


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words of ``texts``, their first and last byte + 1, and where each text's words begin.

    Bytes count from the first text; null texts have no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = _LOWER[data]
    word = np.append(_WORD[data], False)
    first = word[:-1].copy()
    first[1:] &= ~word[:-2]
    first[offsets[:-1][offsets[:-1] < size]] = word[offsets[:-1][offsets[:-1] < size]]
    last = word[:-1] & ~word[1:]
    ends_here = offsets[1:][offsets[1:] > 0] - 1
    last[ends_here] = word[ends_here]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.append(0, np.cumsum(ends - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[word[:-1]]))
    return words, starts, ends, np.searchsorted(starts, offsets)


class WaveletTree:
    """Occurrences of a symbol before a position: one bit plane per level, with running counts."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            bit = (symbols >> shift & 1).astype(bool)
            ones = np.append(0, np.cumsum(bit, dtype=np.int32)).astype(np.int32)
            self.levels.append((shift, ones, len(bit) - int(ones[-1])))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for shift, ones, zeros in self.levels:
            bit = symbol >> shift & 1
            position = np.where(bit, zeros + ones[position], position - ones[position])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return position - start


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Suffixes in lexical order, by prefix doubling.

    Code 0 separates stretches.  Separators rank by position, so no comparison runs past one.
    """
    gap = codes == 0
    rank = np.where(gap, np.cumsum(gap) - 1, codes + int(gap.sum()))
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        differs = np.diff(key[order]) != 0
        if differs.all():
            return order
        rank[order] = np.append(0, np.cumsum(differs))
        step *= 2


class FmIndex:
    """Full-text index over word codes that begin and end with the separator 0."""

    def __init__(self, codes: np.ndarray, symbols: int):
        order = suffix_order(codes)
        self.before = codes[order - 1]
        self.tree = WaveletTree(self.before, symbols.bit_length())
        self.less = np.append(0, np.cumsum(np.bincount(codes, minlength=symbols + 1)))
        # The first word of each stretch is always kept, so walking back never meets a separator.
        kept = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.kept, self.positions = np.append(0, np.cumsum(kept)), order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; rows are padded on the left."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.before), dtype=np.int64)
        width = phrases.shape[1]
        for back in range(1, width + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[live, width - back]
            low[live] = self.less[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.less[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the next kept one."""
        row, steps, out = row.copy(), 0, np.zeros(len(row), dtype=np.int64)
        at = np.arange(len(row))
        while len(at):
            found = self.kept[row + 1] > self.kept[row]
            out[at[found]] = self.positions[self.kept[row[found]]] + steps
            at, row = at[~found], row[~found]
            symbol = self.before[row]
            row = self.less[symbol] + self.tree.rank(symbol, row)
            steps += 1
        return out


class Phrases:
    """Distinct phrases of a block of benchmark items, coded by the words they use."""

    def __init__(self, items: list[tuple[int, list[str]]], window: int):
        owners: dict[tuple[str, ...], set[int]] = {}
        for item, words in items:
            for i in range(max(1, len(words) - window + 1)):
                owners.setdefault(tuple(words[i : i + window]), set()).add(item)
        vocabulary = sorted({w for phrase in owners for w in phrase})
        code = {w: i for i, w in enumerate(vocabulary, 1)}
        self.vocabulary = pa.array(vocabulary, pa.large_string())
        self.lengths = np.array([len(p) for p in owners], dtype=np.int64)
        self.codes = np.zeros((len(owners), window), dtype=np.int64)
        for row, phrase in enumerate(owners):
            self.codes[row, window - len(phrase) :] = [code[w] for w in phrase]
        self.items = [np.array(sorted(v), dtype=np.int64) for v in owners.values()]
        self.shortest = int(self.lengths.min(initial=window))


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0..n-1 for each n in ``sizes``, one after another."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _stretches(codes: np.ndarray, doc_starts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of benchmark words, within one text, that can hold a phrase."""
    known = codes > 0
    edge = np.zeros(len(codes) + 1, dtype=bool)
    edge[doc_starts] = True
    edge[1:-1] |= known[1:] != known[:-1]
    cuts = np.flatnonzero(edge)
    sizes = np.diff(cuts)
    keep = (sizes >= shortest) & known[cuts[:-1]]
    return cuts[:-1][keep], sizes[keep]


def _occurrences(codes: np.ndarray, doc_starts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase number of every occurrence in a shard."""
    none = np.zeros(0, dtype=np.int64)
    if not len(codes):
        return none, none
    # A word that no phrase uses can't be part of an occurrence: the index leaves out exactly those.
    starts, sizes = _stretches(codes, doc_starts, phrases.shortest)
    if not len(starts):
        return none, none
    word_at = np.repeat(starts, sizes) + _counting(sizes)
    place = np.arange(len(word_at)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)
    stored = np.zeros(len(word_at) + len(sizes) + 1, dtype=np.int64)
    word_of = np.zeros_like(stored)
    stored[place], word_of[place] = codes[word_at], word_at
    index = FmIndex(stored, len(phrases.vocabulary))
    low, high = index.search(phrases.codes, phrases.lengths)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    return word_of[index.locate(np.repeat(low, count) + _counting(count))], phrase


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, list[list[dict]], list[list[int]]]:
    """For each text its number of words, the merged spans of occurrences, and the items that occur."""
    words, starts, ends, doc_starts = split_words(texts)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    items: list[set[int]] = [set() for _ in range(len(texts))]
    codes = pc.fill_null(pc.index_in(words, value_set=phrases.vocabulary), -1).to_numpy(zero_copy_only=False)
    at, phrase = _occurrences(codes.astype(np.int64) + 1, doc_starts, phrases)
    doc = np.searchsorted(doc_starts, at, side="right") - 1
    for d, p in np.unique(np.stack([doc, phrase], axis=1), axis=0).tolist():
        items[d].update(phrases.items[p])
    order = np.argsort(at, kind="stable")
    reach = np.maximum.accumulate((at + phrases.lengths[phrase])[order]) if len(at) else at
    at, doc = at[order], doc[order]
    new = np.flatnonzero(np.r_[True, (at[1:] > reach[:-1]) | (doc[1:] != doc[:-1])]) if len(at) else at
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    text_starts = np.cumsum(sizes) - sizes
    current, points = -1, None
    for first, last, d in zip(at[new], reach[np.append(new[1:], len(at)) - 1] if len(at) else at, doc[new]):
        if d != current:
            data = np.frombuffer(texts[int(d)].as_py().encode("utf-8"), dtype=np.uint8)
            current, points = d, np.append(0, np.cumsum((data & 0xC0) != 0x80))
        spans[d].append(
            {
                "first_word": int(first - doc_starts[d]),
                "end_word": int(last - doc_starts[d]),
                "start": int(points[starts[first] - text_starts[d]]),
                "end": int(points[ends[last - 1] - text_starts[d]]),
            }
        )
    return np.diff(doc_starts), spans, [sorted(i) for i in items]


def merge_spans(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans of one text joined, in order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first_word"]):
        if out and span["first_word"] <= out[-1]["end_word"]:
            if span["end_word"] > out[-1]["end_word"]:
                out[-1] = out[-1] | {k: span[k] for k in ("end_word", "end")}
        else:
            out.append(span)
    return out


def _search_pass(phrases, text_col: str, keep: list[str], first: bool):
    """Index each shard of documents, search one block of phrases, and add to earlier findings."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
            shard = np.cumsum(size, dtype=np.int64) // SHARD_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(size)]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches):
            n_words, spans, items = find_phrases(batch.column(text_col), phrases.value)
            if not first:
                spans = [merge_spans(a + b) for a, b in zip(batch.column("spans").to_pylist(), spans)]
                items = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), items)]
            yield pa.record_batch(
                {c: batch.column(c) for c in keep}
                | {
                    "n_words": pa.array(n_words, pa.int64()),
                    "spans": pa.array(spans, SPAN_TYPE),
                    "items": pa.array(items, pa.list_(pa.int64())),
                }
            )

    return run


def phrase_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """The phrases of all benchmark items, a bounded number at a time."""
    held: list[tuple[int, list[str]]] = []
    phrases = 0
    for row in benchmark.select(id_col, text_col).dropna().toLocalIterator():
        words = split_words(pa.array([row[1]]))[0].to_pylist()
        if words:
            held.append((row[0], words))
            phrases += max(1, len(words) - window + 1)
        if phrases >= BLOCK_PHRASES:
            yield Phrases(held, window)
            held, phrases = [], 0
    # A last block without phrases still counts the words where nothing is searched.
    yield Phrases(held, window)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` of benchmark passages and the ``items`` they come from.

    Every ``window`` consecutive words of an item are a phrase; a shorter item is one phrase.
    Overlapping occurrences are merged to spans, given in words and in code points, ends
    exclusive.  Words are lower-cased runs of letters, digits and non-ASCII characters.
    Null and blank texts have no words and no spans; items that are null, blank or without
    id are left out; an empty benchmark finds nothing.  ``keep`` names the columns of
    ``docs`` to return (all by default); columns named like the results are replaced.
    """
    keep = [c for c in (keep or docs.columns) if c not in ("n_words", "spans", "items")]
    docs = docs.select(*dict.fromkeys([*keep, text_col]))
    found, first = None, True
    for phrases in phrase_blocks(benchmark, item_id_col, item_text_col, window):
        if found is not None:
            docs = materialize(found)
        columns = docs.columns if first else docs.columns[:-3]
        schema = StructType([docs.schema[c] for c in columns] + RESULT_FIELDS)
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        found = docs.mapInArrow(_search_pass(shared, text_col, columns, first), schema)
        first = False
    return found.select(*keep, "n_words", "spans", "items")


def without_passages(text: Column, spans: Column) -> Column:
    """``text`` without the ``spans`` found in it; a line end takes the place of each."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"].cast("int")))
    starts = F.concat(F.transform(spans, lambda s: s["start"].cast("int")), F.array(F.length(text)))
    pieces = F.zip_with(ends, starts, lambda a, b: text.substr(a + 1, b - a))
    return F.when(F.size(spans) > 0, F.concat_ws("\n", pieces)).otherwise(text)
