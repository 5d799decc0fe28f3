"""Text quality as a probability, from a factorisation machine.

A document becomes a sparse vector of hashed words, binned structure statistics
(share of capitals, symbols, repeated words and so on) and binned metadata. The
machine scores

    bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

where the pairwise part needs one pass over the vector, because it equals
half of (sum_i v_i x_i)^2 - sum_i (v_i x_i)^2, summed over the ranks.

Fitting uses a bounded sample of labelled documents; scoring is a column
expression that runs over every document without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 16
BINS = 32
N_STATISTICS = 10

# Byte classes: 0 other, 1 capital, 2 small letter, 3 digit, 4 white space, 5 comma or full stop, 6 symbol, 7 non-ASCII.
_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[33:127] = 6
_BYTE_CLASS[65:91] = 1
_BYTE_CLASS[97:123] = 2
_BYTE_CLASS[48:58] = 3
_BYTE_CLASS[[9, 10, 11, 12, 13, 32]] = 4
_BYTE_CLASS[[44, 46]] = 5
_BYTE_CLASS[128:] = 7


@dataclass
class Model:
    """Weights of a fitted machine; metadata is how many metadata values it expects."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: int


def _share_bin(part: float, whole: float) -> int:
    return min(BINS - 1, int(BINS * part / whole)) if whole else 0


def _size_bin(value: float | None) -> int:
    """Half-octave bin of a count; missing values have the last bin to themselves."""
    if value is None or value != value:
        return BINS - 1
    return min(BINS - 2, int(2 * np.log2(1 + max(0.0, float(value)))) // 2)


def features(text: str | None, metadata: Sequence[float | None] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a document's features. A null text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = Counter(text.split())
    total = words.total()
    kinds = np.bincount(_BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=8)
    solid = len(raw) - int(kinds[4])
    bins = [
        *(_share_bin(int(kinds[k]), solid) for k in (1, 3, 5, 6, 7)),
        _share_bin(len(words), total),
        _share_bin(max(words.values(), default=0), total),
        _size_bin(total),
        _size_bin(solid / total if total else 0),
        _size_bin(total / (1 + text.count("\n"))),
        *map(_size_bin, metadata),
    ]
    index = np.empty(len(words) + len(bins), np.int64)
    value = np.empty(len(index), np.float32)
    index[: len(words)] = [crc32(w.encode("utf-8", "replace")) % WORD_BUCKETS for w in words]
    index[len(words):] = [WORD_BUCKETS + BINS * i + b for i, b in enumerate(bins)]
    counts = np.log1p(np.fromiter(words.values(), np.float32, len(words)))
    value[: len(words)] = counts / (np.sqrt((counts * counts).sum()) or 1)
    value[len(words):] = 0.5
    return index, value


def raw_score(model: Model, index: np.ndarray, value: np.ndarray) -> float:
    """Log-odds of label 1."""
    mixed = model.factors[index] * value[:, None]
    pairs = 0.5 * float((mixed.sum(0) ** 2 - (mixed * mixed).sum(0)).sum())
    return model.bias + float(model.weights[index] @ value) + pairs


def fit(rows: Sequence[tuple[np.ndarray, np.ndarray, int]], metadata: int = 0, rank: int = 8,
        epochs: int = 8, batch: int = 32, rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> Model:
    """Fit a machine to (indices, values, label) rows by AdaGrad on the logistic loss.

    Without rows, or with one label only, the score is that label's smoothed share everywhere.
    """
    size = WORD_BUCKETS + BINS * (N_STATISTICS + metadata)
    rng = np.random.default_rng(seed)
    ones = sum(y for _, _, y in rows)
    model = Model(float(np.log((ones + 1) / (len(rows) - ones + 1))), np.zeros(size, np.float32),
                  rng.normal(0, 0.01, (size, rank)).astype(np.float32), metadata)
    if ones in (0, len(rows)):
        model.factors[:] = 0
        return model
    seen_w, seen_v = np.full(size, 1e-2, np.float32), np.full((size, rank), 1e-2, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), batch):
            part = [rows[i] for i in order[start:start + batch]]
            index = np.concatenate([p[0] for p in part])
            value = np.concatenate([p[1] for p in part])[:, None]
            starts = np.cumsum([0, *(len(p[0]) for p in part[:-1])])
            owner = np.repeat(np.arange(len(part)), [len(p[0]) for p in part])
            mixed = model.factors[index] * value
            sums = np.add.reduceat(mixed, starts)
            logit = (model.bias + np.add.reduceat(model.weights[index] * value[:, 0], starts)
                     + 0.5 * (sums ** 2 - np.add.reduceat(mixed * mixed, starts)).sum(1))
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - np.array([p[2] for p in part])
            error = error.astype(np.float32)
            touched, place = np.unique(index, return_inverse=True)
            grad_w = np.bincount(place, error[owner] * value[:, 0]).astype(np.float32) + decay * model.weights[touched]
            each = error[owner][:, None] * value * (sums[owner] - mixed)
            grad_v = np.stack([np.bincount(place, each[:, k]) for k in range(rank)], 1).astype(np.float32)
            grad_v += decay * model.factors[touched]
            seen_w[touched] += grad_w ** 2
            seen_v[touched] += grad_v ** 2
            model.weights[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= rate * grad_v / np.sqrt(seen_v[touched])
            model.bias -= rate * 0.1 * float(error.mean())
    return model


def train(labelled: DataFrame, documents: DataFrame, metadata: Sequence[str] = (), sample: int = 6000) -> Model:
    """Fit a machine on at most `sample` labelled documents.

    labelled has doc_id and label (0 or 1); rows with a null in either are left
    out. The sample takes the smallest hashes of doc_id, so it is the same on
    every run and its features always fit the driver.
    """
    chosen = (labelled.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    texts = documents.select("doc_id", "text", *[F.col(m).cast("double").alias(f"m{i}") for i, m in enumerate(metadata)])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [features(r.text, r[4:]) for r in
                     rows[["label", "doc_id", "text", *rows.columns[3:]]].itertuples(index=True)]
            yield pd.DataFrame({"doc_id": rows.doc_id, "i": [i for i, _ in found], "x": [x for _, x in found],
                                "label": rows.label})

    rows = (texts.join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "label", *texts.columns[2:])
            .mapInPandas(extract, "doc_id bigint, i array<bigint>, x array<float>, label int").toPandas())
    rows = rows.sort_values("doc_id", kind="stable")
    return fit([(np.asarray(i), np.asarray(x, np.float32), int(y)) for i, x, y in zip(rows.i, rows.x, rows.label)],
               len(metadata))


def quality_score(model: Model, text: Column, *metadata: Column) -> Column:
    """Probability (0 to 1) of label 1 for each text; null and empty texts are scored too."""
    if len(metadata) != model.metadata:
        raise ValueError(f"the model was fitted with {model.metadata} metadata columns")

    @F.pandas_udf("double")
    def score(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for texts, *extra in columns:
            logits = [raw_score(model, *features(t, m)) for t, *m in zip(texts, *extra)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))

    return score(text, *[m.cast("double") for m in metadata])
