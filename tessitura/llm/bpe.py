"""Byte-pair encoding and decoding of text columns with a stored vocabulary."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Characters encoded together in one set of numpy arrays.
CHUNK_CHARS = 6_000_000
#: Unicode white space beyond ASCII.
WIDE_SPACE = regex.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder for lower-case vocabularies whose words carry an end mark.

    Text is split at special tokens, put into NFC, lower-cased and cut into words;
    white space is dropped.  The merges of many words run together: their symbols lie in
    one flat array, the rank of each neighbouring pair is found by binary search over
    the sorted pair keys, and every word merges its lowest-ranked pair in each round.
    Which characters are letters and digits follows the Unicode tables of ``regex``;
    encoders with older tables may cut words elsewhere at the newest scripts.
    """

    def __init__(self, spec: str):
        model = json.loads(spec)
        self.vocab: dict[str, int] = model["model"]["vocab"]
        self.suffix: str = model["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        split = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = split.replace(r"\s", r"\p{White_Space}")
        size = len(self.vocab) + len(self.special)
        self.size = size
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        keys = np.array([self.vocab[a] * size + self.vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([self.vocab[a + b] for a, b in pairs], dtype=np.int64)
        characters = byte_characters()
        self.inner = np.array([self.vocab[c] for c in characters], dtype=np.int64)
        self.final = np.array([self.vocab[c + self.suffix] for c in characters], dtype=np.int64)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "splitter", "tokens")}

    @cached_property
    def words(self):
        return regex.compile(self.pattern)

    @cached_property
    def splitter(self):
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    @cached_property
    def tokens(self) -> np.ndarray:
        table = np.full(self.size, "", dtype=object)
        for token, i in (self.vocab | self.special).items():
            table[i] = token
        return table

    def _rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the pair that begins at each position; the number of merges if there is none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        valid = (self.keys[found] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(valid, self.ranks[found], len(self.merged))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the non-empty ``words`` one after another, and how many each word has."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self.inner[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(words)), lengths)
        rank = self._rank(symbols, owner, np.arange(len(symbols)))
        done_symbols, done_owner = [symbols[:0]], [owner[:0]]
        none = len(self.merged)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
            over = best == none
            done_symbols.append(symbols[over])
            done_owner.append(owner[over])
            # Of overlapping equal pairs, as in "aaa", every second one from the left merges.
            hit = np.flatnonzero((rank == best) & ~over)
            runs = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.repeat(runs, np.diff(np.append(runs, len(hit))))
            hit = hit[place % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            # Only pairs that touch a merged symbol have a new rank.
            touched = np.zeros(len(symbols), dtype=bool)
            touched[hit] = True
            keep = ~over
            keep[hit + 1] = False
            symbols, owner, rank, touched = symbols[keep], owner[keep], rank[keep], touched[keep]
            touched[:-1] |= touched[1:]
            changed = np.flatnonzero(touched)
            rank[changed] = self._rank(symbols, owner, changed)
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(owner, minlength=len(words))

    def normalize(self, text: str | None) -> str:
        """``text`` in NFC and lower case with plain white space; special tokens become ``S<id>``.

        Lower-cased text has no capital S, so the marks can't be mistaken.
        """
        out = []
        for i, part in enumerate(self.splitter.split(text or "") if self.splitter else [text or ""]):
            if i % 2:
                out.append(f" S{self.special[part]} ")
            else:
                # Each character is lower-cased by itself: a final capital sigma gets no special form.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.append(part if part.isascii() else WIDE_SPACE.sub(" ", part))
        return "".join(out)

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Encode normalized texts: each distinct piece between white space is merged once."""
        lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = lists.flatten().dictionary_encode()
        words: list[str] = []
        counts = []
        marks = {}
        for i, piece in enumerate(coded.dictionary.to_pylist()):
            if piece[:1] == "S":
                marks[len(words)] = int(piece[1:])
            found = [piece] if piece.isalpha() or piece[:1] == "S" else self.words.findall(piece)
            words += found
            counts.append(len(found))
        ids, sizes = self.merge([w.encode("utf-8") for w in words])
        word_ends = np.append(0, np.cumsum(sizes))
        if marks:
            # A special token's mark was merged like a word; its id takes the place of the first symbol.
            at = np.fromiter(marks, dtype=np.int64)
            ids[word_ends[at]] = list(marks.values())
            keep = np.ones(len(ids), dtype=bool)
            for a in at:
                keep[word_ends[a] + 1 : word_ends[a + 1]] = False
            ids, sizes[at] = ids[keep], 1
            word_ends = np.append(0, np.cumsum(sizes))
        piece_ends = word_ends[np.append(0, np.cumsum(counts)).astype(np.int64)]
        piece = coded.indices.to_numpy()
        size = np.diff(piece_ends)[piece] if len(piece) else np.zeros(0, np.int64)
        ends = np.append(0, np.cumsum(size))
        take = np.repeat(piece_ends[:-1][piece] - ends[:-1], size) + np.arange(ends[-1])
        packed = ids[take].astype("<u4").tobytes()
        cuts = (ends[lists.offsets.to_numpy()] * 4).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_batch(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed token ids of each text; null and blank texts give no tokens."""
        out: list[bytes] = []
        chunk: list[str] = []
        size = 0
        for text in texts:
            chunk.append(self.normalize(text))
            size += len(chunk[-1])
            if size > CHUNK_CHARS:
                out += self._encode(chunk)
                chunk, size = [], 0
        return out + self._encode(chunk) if chunk else out

    def decode(self, packed: bytes) -> str:
        """The stored vocabulary names no decoder, so tokens are joined by single spaces."""
        return " ".join(self.tokens[np.frombuffer(packed, dtype="<u4")])


def load(spark: SparkSession, path: str):
    """Read a vocabulary file on the driver and broadcast it (a few MB, fixed by the vocabulary)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(WordBpe(f.read()))


def encode(model, text: Column) -> Column:
    """Token ids of a text column as binary: little-endian unsigned 32-bit integers.

    ``model`` comes from :func:`load`.  Null and empty texts give empty binary.
    """

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.encode_batch(texts), dtype=object)

    return run(text)


def decode(model, ids: Column) -> Column:
    """Text of packed token ids; null and empty give the empty text."""

    @F.pandas_udf("string")
    def run(packed: pd.Series) -> pd.Series:
        return pd.Series([model.value.decode(p or b"") for p in packed], dtype=object)

    return run(ids)
