"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.llm.components import connected_components
from tessitura.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Bits left free inside a bucket; a bucket never holds more than 2 to this power fingerprints.
FREE_BITS = 16
#: Row and block meetings whose distances are counted at once (about 50 bytes each).
MEETINGS = 2_000_000
LANES = np.uint64(0x0101010101010101)
SHIFTS = np.arange(8, dtype=np.uint64)
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority vote over the hashes of all word shingles of ``text``."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    hashes = np.frombuffer(digests, dtype=">u8").astype(np.uint64)
    # Eight bit positions are counted at once in the byte lanes of a word, 255 hashes at a time.
    lanes = (hashes[:, None] >> SHIFTS) & LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)  # [bit in byte, byte]
    bits = (counts.T.ravel() * 2 > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column (bigint) of a text column; null and blank texts give 0."""

    @F.pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def close_rows(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``max_bits`` bits.

    Bit planes are stored vertically: word ``b`` of plane ``p`` holds bit ``p`` of rows
    64b to 64b+63.  A row meets 64 others per word operation; carry-save counters keep
    the distances, and a block is dropped as soon as all of its rows are too far away.
    """
    n = len(prints)
    blocks = -(-n // 64)
    padded = np.zeros(blocks * 64, dtype=np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(blocks, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(2, 0, 1).copy(), axis=2, bitorder="little")
    planes = np.ascontiguousarray(planes).reshape(64, -1).view(np.uint64)

    rows = np.flatnonzero(ends > np.arange(n) + 1)
    # Rows meet their blocks a bounded number at a time, however large a bucket is.
    meetings = np.cumsum((ends[rows] - 1) // 64 - (rows + 1) // 64 + 1)
    parts = np.split(rows, np.flatnonzero(np.diff(meetings // MEETINGS)) + 1)
    pairs = [_close_to(part, prints, planes, ends, max_bits) for part in parts]
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _close_to(
    rows: np.ndarray, prints: np.ndarray, planes: np.ndarray, ends: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of :func:`close_rows` whose first row is one of ``rows``."""
    if not len(rows):
        return rows, rows
    first, last = (rows + 1) // 64, (ends[rows] - 1) // 64
    query = np.repeat(rows, last - first + 1)
    offset = np.arange(len(query)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
    block = np.repeat(first, last - first + 1) + offset
    low = np.clip(query + 1 - block * 64, 0, 63).astype(np.uint64)
    high = np.clip(ends[query] - block * 64, 1, 64).astype(np.uint64)
    near = (ONES << low) & (ONES >> (np.uint64(64) - high))

    width = max_bits.bit_length()
    counter = np.zeros((width, len(query)), dtype=np.uint64)
    for p in range(64):
        sign = np.uint64(0) - ((prints[query] >> np.uint64(p)) & np.uint64(1))
        carry = planes[p][block] ^ sign
        for digit in range(width):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        near &= ~carry
        if p % 8 == 7:
            above, equal = np.zeros_like(near), np.full_like(near, ONES)
            for digit in reversed(range(width)):
                if max_bits >> digit & 1:
                    equal &= counter[digit]
                else:
                    above |= equal & counter[digit]
                    equal &= ~counter[digit]
            near &= ~above
            alive = np.flatnonzero(near)
            query, block, near, counter = query[alive], block[alive], near[alive], counter[:, alive]
    flags = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(flags)
    return query[at], block[at] * 64 + bit


def _spanning(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the least row that the pairs connect it with."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _link_buckets(max_bits: int):
    """Compare the rows of every bucket; input is sorted by bucket, output links rows to one another."""

    def links(ids: np.ndarray, prints: np.ndarray, band: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero(np.r_[True, (band[1:] != band[:-1]) | (key[1:] != key[:-1]), True])
        ends = np.repeat(new[1:], np.diff(new))
        label = _spanning(*close_rows(prints, ends, max_bits), len(ids))
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.record_batch({"a": ids[moved], "b": ids[label[moved]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            columns[1] = columns[1].astype(np.int64).view(np.uint64)
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            if not len(columns[0]):
                continue
            # The last bucket may go on in the next batch.
            band, key = columns[2], columns[3]
            cut = int(np.flatnonzero((band == band[-1]) & (key == key[-1]))[0])
            held = [c[cut:] for c in columns]
            if cut:
                yield links(*(c[:cut] for c in columns))
        if held is not None:
            yield links(*held)

    return run


def _bucket_masks(max_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree fully under at least one."""
    parts = max(max_bits + 1, 64 * max_bits // FREE_BITS)
    edges = [64 * i // parts for i in range(parts + 1)]
    fields = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(fields, parts - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct fingerprints within ``max_bits`` bits.

    ``prints`` has ``id`` and ``fingerprint``, each fingerprint once.  The links connect
    exactly the fingerprints that a full comparison would connect, though not every
    close pair is listed.  A bucket holds the fingerprints that agree in all but
    ``FREE_BITS`` bits, so its size is bounded however alike the texts are.
    """
    if max_bits == 0:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    bands = F.array(
        *(
            F.struct(F.lit(i).cast("short").alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
            for i, m in enumerate(_bucket_masks(max_bits))
        )
    )
    return (
        prints.select("id", "fingerprint", F.explode(bands).alias("bucket"))
        .select("id", "fingerprint", "bucket.band", "bucket.key")
        .repartition("band", "key")
        .sortWithinPartitions("band", "key", "id")
        .mapInArrow(_link_buckets(max_bits), "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the least id that links reach, the document itself included.
    Blank and null texts have fingerprint 0 and are linked like any other.  Repeated
    rows stay repeated.  A row without an id takes the component of its fingerprint,
    which is null if no row with an id has that fingerprint.  An empty table gives an
    empty result.  Copies are reduced to one row per fingerprint before any comparison.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint"))
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")).filter("id is not null"))
    nodes = connected_components(link_fingerprints(distinct, max_bits))
    classes = distinct.join(nodes, distinct["id"] == nodes["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )
