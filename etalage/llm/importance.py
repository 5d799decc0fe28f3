"""Documents drawn so that their words are spread as in a target text collection.

Each run of words falls into one of a fixed number of buckets, by its CRC-32. How much
more common a bucket is in the target than in the corpus is its gain, and a document
weighs as much as the gains of its runs together. With noise of a Gumbel distribution
added, the highest scores are a sample without replacement by weight.

Runs are never built as strings. The different words of some texts, each between
delimiters, form an Aho-Corasick automaton and carry their CRC and length. One scan of a
text emits them in order, and those of neighbours combine into the CRC of a run.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalage.functions.ranking import add_positions
from etalage.llm.storage import stored

BUCKETS = 10_000
FEWEST_WORDS = 20
ROWS_PER_RANGE = 1 << 16
BYTES_AT_ONCE = 1 << 25
# Letters, digits and all bytes beyond ASCII make up words; A-Z become small, the rest are delimiters.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


@lru_cache(maxsize=64)
def _zero_bytes(power: int) -> np.ndarray:
    """What 2**power zero bytes make of a CRC register, as four tables of 256 (one per byte of the register)."""
    if power:
        half = _zero_bytes(power - 1)
        return np.stack([_through(half, row) for row in half])
    # The CRC of one zero byte on top of a register is linear but for a constant, which the XOR takes out.
    none = zlib.crc32(b"\0", 0)
    return np.array([[zlib.crc32(b"\0", byte << 8 * place) ^ none for byte in range(256)] for place in range(4)], np.uint32)


def _through(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    out = tables[0][registers & 255]
    for place in range(1, 4):
        out = out ^ tables[place][registers >> np.uint32(8 * place) & 255]
    return out


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings one after the other, from their CRCs and the length of the second."""
    first = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        longer = (length >> power & 1).astype(bool)
        first[longer] = _through(_zero_bytes(power), first[longer])
    return first ^ second


class WordDictionary:
    """The different words of some texts, with the CRC and length of each."""

    def __init__(self, texts: Sequence[str]):
        words = sorted(set().union(*(t.split(" ") for t in texts)) - {""})
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(words):
            self.automaton.add_word(f" {word} ", i)
        self.automaton.make_automaton()
        self.crc = np.fromiter((zlib.crc32(w.encode("latin-1")) for w in words), np.uint32, len(words))
        self.length = np.fromiter(map(len, words), np.int64, len(words))

    def runs(self, text: str, longest: int) -> tuple[int, np.ndarray]:
        """How many words a text has, and the CRC of every run of 1 to `longest` words joined by single spaces."""
        found = np.fromiter((i for _, i in self.automaton.iter(text)), np.int64) if self.crc.size else np.empty(0, np.int64)
        crc, length = self.crc[found], self.length[found]
        space = np.full(len(found), zlib.crc32(b" "), np.uint32)
        runs = [crc]
        for size in range(1, min(longest, len(found))):
            before = joined_crc(runs[-1][:-1], space[size:], np.ones(len(found) - size, np.int64))
            runs.append(joined_crc(before, crc[size:], length[size:]))
        return len(found), np.concatenate(runs)


def _delimited(text: str | None) -> str:
    """One character per byte, words in small letters, with a space before and after each."""
    return f" {(text or '').encode('utf-8', 'replace').translate(_WORD_BYTES).decode('latin-1')} "


def word_runs(texts: Sequence[str | None], longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """WordDictionary.runs of each text; the dictionary is made anew for every 32 MB of texts."""
    held, size = [], 0
    for i, text in enumerate(texts, 1):
        held.append(_delimited(text))
        size += len(held[-1])
        if size >= BYTES_AT_ONCE or i == len(texts):
            words = WordDictionary(held)
            yield from (words.runs(t, longest) for t in held)
            held, size = [], 0


def _bucketed(rows: DataFrame, longest: int, buckets: int, name: str) -> DataFrame:
    """(doc_id, n_words, runs): the bucket of each run, packed as 32-bit integers."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = [(n, (crc % buckets).astype("<u4").tobytes()) for n, crc in word_runs(part.text.tolist(), longest)]
            yield pd.DataFrame({"doc_id": part.doc_id, "n_words": [n for n, _ in found], "runs": [r for _, r in found]})

    return stored(rows.mapInPandas(describe, "doc_id bigint, n_words bigint, runs binary"), name)


def _totals(described: DataFrame, buckets: int) -> np.ndarray:
    """Runs per bucket. Each task sums up its own, so the driver gets one row per bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(buckets, np.int64)
        for part in batches:
            for runs in part.runs:
                sums += np.bincount(np.frombuffer(runs, "<u4"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(sums), "n": sums[sums > 0]})

    totals = np.zeros(buckets, np.int64)
    for row in described.select("runs").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    return totals


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down; one run is added to each."""
    in_target, in_corpus = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             fewest_words: int = FEWEST_WORDS, seed: int = 2024) -> DataFrame:
    """Score documents (doc_id, text) by likeness to target (text) and rank the `percent` of highest score.

    Returns doc_id, n_features (runs of 1 to `longest` words), weight, score and rank of
    every row. Only documents of at least fewest_words words are ranked, equal scores by
    doc_id; rank is null for those not drawn. Null and empty texts have no words. The
    noise depends on doc_id and seed alone; rows without doc_id share one value.
    """
    described = _bucketed(documents.select("doc_id", "text"), longest, buckets, "word_runs")
    wanted = _bucketed(target.selectExpr("CAST(NULL AS BIGINT) AS doc_id", "text"), longest, buckets, "target_runs")
    gains = bucket_gains(_totals(wanted, buckets), _totals(described, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            runs = [np.frombuffer(r, "<u4") for r in part.runs]
            yield pd.DataFrame({"doc_id": part.doc_id, "n_words": part.n_words, "n_features": [len(r) for r in runs],
                                "weight": [int(gains[r].sum()) for r in runs]})

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("bigint") + 0.5) / 4294967296
    weighed = described.mapInPandas(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "document_scores")
    return _with_ranks(scored, F.col("n_words") >= fewest_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _with_ranks(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Ranks by falling score. Rows are numbered within ranges of scores, whose borders Spark estimates."""
    candidates = scored.where(eligible)
    n = candidates.count()
    ranges = n // ROWS_PER_RANGE + 1
    borders = candidates.agg(F.percentile_approx("score", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] \
        if ranges > 1 else None
    above = F.size(F.filter(F.array(*map(F.lit, sorted(set(borders or [0])))), lambda border: border <= F.col("score")))
    placed = add_positions(candidates, [F.col("score").desc(), F.col("doc_id").asc()], -above, name="rank")
    drawn = placed.withColumn("rank", F.when(F.col("rank") <= n * percent // 100, F.col("rank")))
    return drawn.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("bigint")))
