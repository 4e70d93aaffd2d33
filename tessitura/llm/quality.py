"""Quality classifier: indicators of word and character-shape n-grams scaled by class log-count ratios, and a linear hinge-loss model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed n-grams of shapes, one feature for a word that stands three times in a row, and hashed words and word pairs.
HASHED = 1 << 16
WORD_BITS = 18
FEATURES = HASHED + 1 + (1 << WORD_BITS)
#: Longest n-gram of character shapes.
LONGEST = 6
#: Labelled documents on which the linear model is fitted, about; log-count ratios use all of them.
FIT_ROWS = 6_000
#: Longest label table that is sent to every executor (16 bytes a row).
BROADCAST_LABELS = 4_000_000
#: Count added to each n-gram in each class.
SMOOTHING = 1.0
#: Cost of a hinge loss against the squared norm of the weights.
COST = 1.0
EPOCHS = 12
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words; in scripts that put no blanks between them, single characters.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")


def _shape_of_bytes() -> np.ndarray:
    """Letters become a or A, digits 0, other white space a blank; marks and line ends stay."""
    shape = np.arange(256, dtype=np.uint8)
    shape[128:] = ord("a")
    shape[ord("a") : ord("z") + 1] = ord("a")
    shape[ord("A") : ord("Z") + 1] = ord("A")
    shape[ord("0") : ord("9") + 1] = ord("0")
    shape[:33] = ord(" ")
    shape[ord("\n")] = ord("\n")
    return shape


SHAPE = _shape_of_bytes()
#: Shapes of which a run counts as one: a word looks the same however long it is.
JOINED = np.isin(np.arange(256), [ord(c) for c in "aA0 "])


def ngrams(text: str | None) -> np.ndarray:
    """Distinct features of the whole ``text``: words, word pairs and n-grams of character shapes, hashed.

    Words tell what a text is about and how it says it.  Shapes tell prose from lists,
    shouting, markup and symbol noise in any language, and short texts hold the same ones
    as long texts.  Null and empty texts have none.
    """
    text = text or ""
    shape = SHAPE[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    shape = shape[~((np.diff(shape, prepend=0) == 0) & JOINED[shape])].astype(np.uint64)
    seen = np.zeros(HASHED + 1, dtype=bool)
    code = np.zeros(len(shape) + 1, dtype=np.uint64)
    for n in range(1, min(LONGEST, len(shape)) + 1):
        code = (code[:-1] << np.uint64(8)) | shape[n - 1 :]
        seen[((code * MIX + np.uint64(n)) * MIX) >> np.uint64(48)] = True
    words = text.split()
    seen[HASHED] = any(a == b == c for a, b, c in zip(words, words[1:], words[2:]))
    hashes = [crc32(word.encode("utf-8", "surrogatepass")) for word in WORD.findall(text.lower())]
    single = np.array(hashes, dtype=np.uint64) * MIX
    pairs = (single[:-1] ^ (single[:-1] >> np.uint64(32))) * MIX + single[1:]
    # A text has few of the many word features, so these are sorted and not looked for among all.
    found = np.union1d(*((code * MIX) >> np.uint64(64 - WORD_BITS) for code in (single, pairs)))
    return np.concatenate([np.flatnonzero(seen), HASHED + 1 + found.astype(np.int64)])


@dataclass
class QualityModel:
    """Linear weights over hashed n-grams, log-count ratios included."""

    weights: np.ndarray
    bias: float
    scale: float = 2.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features))) + self.bias)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.margin(ngrams(text)), -500, 500))))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), dtype=np.int64)
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[label, ngrams(text)] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch({"feature": used, "low": counts[0, used], "high": counts[1, used]})


def dual_coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a hinge-loss model; one dual variable at a time is set to its best value."""
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [ratios[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(len(ratios)), 0.0
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), COST)
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def with_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` that have a row in ``labels``, with its columns.

    A label table of known moderate length is sent to the documents; only longer ones
    make the join shuffle the texts.
    """
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return docs.join(labels, id_col)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label", id_col: str = "doc_id") -> QualityModel:
    """Learn from ``labelled`` documents; rows whose label is neither 0 nor 1 are left out.

    N-grams are counted per class over all labelled documents, on the executors.  The
    linear model is then fitted on a sample of about ``FIT_ROWS`` documents, half of
    them from each class where there are enough, drawn by a hash of the id.  With one
    class only, every document scores as that class; with no rows, as class 1.
    """
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")
    )
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return QualityModel(np.zeros(FEATURES), -1.0 if 0 in sizes else 1.0)
    counts = (
        rows.select("text", "label")
        .mapInArrow(_count_ngrams, "feature bigint, low bigint, high bigint")
        .groupBy("feature")
        .agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
        .toPandas()
    )
    shares = np.full((2, FEATURES), SMOOTHING)
    shares[0, counts["feature"]] += counts["low"]
    shares[1, counts["feature"]] += counts["high"]
    shares /= np.array([[sizes[0] + 2 * SMOOTHING], [sizes[1] + 2 * SMOOTHING]])
    ratios = np.log(shares[1] / shares[0])

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t).astype(np.int32) for t in texts], dtype=object)

    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("label") == 0, FIT_ROWS / 2 / sizes[0]).otherwise(FIT_ROWS / 2 / sizes[1])
    sample = rows.filter(draw < share).select("label", features("text").alias("features")).toPandas()
    fitted = [np.asarray(f, dtype=np.int64) for f in sample["features"]]
    weights, bias = dual_coordinate_descent(fitted, ratios, sample["label"].to_numpy(dtype=np.int64))
    return QualityModel(weights * ratios, bias)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score between 0 and 1 of each whole text; from 0.5 the label is likelier 1 than 0."""
    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return run(text)
