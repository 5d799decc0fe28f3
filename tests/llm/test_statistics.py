"""Corpus-wide models and searches within documents, against brute force on small made-up tables."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from etalage.llm import importance, language_model, periodic_runs
from tests.llm import brute
from tests.llm.conftest import table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(seed: int, n: int = 60) -> dict[int, str | None]:
    rng = random.Random(seed)
    made = {3 * i: " ".join(rng.choices(["A", "b", "É", "c-d", "e", f"w{i}"], k=rng.randrange(40))) for i in range(n)}
    return made | {1: None, 2: "", 4: " \n ", 5: made[3], 7: "b " * 300}


def expected_scores(texts, trains, order, prior):
    """The same model, with every probability worked out from dictionaries of counts."""
    words = {d: ["<s>", *(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(t or "")), "</s>"] for d, t in texts.items()}
    counts = Counter(tuple(w[i:i + k]) for d, w in words.items() if d in trains for k in range(1, order + 1) for i in range(len(w) - k + 1))
    single = {g[0]: c for g, c in counts.items() if len(g) == 1 and g != ("<s>",)}
    n, types, times = sum(single.values()), len(single), Counter(single.values())
    discount = (times[1] + 1) / (times[1] + 2 * times[2] + 2)

    def chance(gram):
        if len(gram) == 1:
            return 1.0 if not n else (single[gram[0]] - discount if gram[0] in single else discount * types) / n
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    return {d: (len(w) - 1, sum(x in single for x in w[1:]), n,
                sum(math.log10((single.get(x, 0) + 0.1) / (n + 0.1 * (types + 1))) for x in w[1:]),
                sum(math.log10(chance(tuple(w[max(0, i - order + 1):i + 1]))) for i in range(1, len(w)))) for d, w in words.items()}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_text_scores_equal_the_counted_model(spark, order):
    texts = texts_of(order)
    trains = {d for d in texts if d % 4}
    found = language_model.score_texts(table(spark, texts.items()), F.col("doc_id") % 4 != 0, order, 2.0).collect()
    expected = expected_scores(texts, trains, order, 2.0)
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(expected[r.doc_id])


def test_the_model_is_a_probability_over_next_words():
    """From any state, the chances of all words seen and of one that is new add up to 1."""
    texts = [b"a b a c", b"b b a", b"c"]
    lengths = [len(t.split()) for t in texts]
    words = sorted({w for t in texts for w in t.split()} | {b"new"})
    packed = language_model._packed(np.array([words.index(w) for t in [*texts, b"new"] for w in t.split()], np.uint32))
    grams = language_model.ChunkGrams(language_model.hashes(words).tobytes(), packed, np.array([*lengths, 1]), 3)
    counts = grams.counts([True] * 3 + [False])
    every = np.unique(np.delete(grams.at[0], grams.starts)).tolist()
    single = counts[every]
    corpus = language_model.Corpus(int(single.sum()), int((single > 0).sum()), int((single == 1).sum()), int((single == 2).sum()))
    automaton = language_model.BackoffAutomaton(grams, counts, corpus, 2.0)
    final = set(grams.at[:, grams.ends - 1].ravel().tolist())        # nothing follows an end
    for state in {automaton.start, *(t for g, t in enumerate(automaton.target) if g not in final)}:
        automaton.start = state
        assert sum(10 ** automaton.read([w]) for w in every) == pytest.approx(1)


def test_scores_without_texts_to_learn_from(spark):
    assert language_model.score_texts(table(spark, []), F.lit(True)).count() == 0
    row, = language_model.score_texts(table(spark, [(None, "a b")]), F.lit(None).cast("boolean")).collect()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (None, 3, 0, 0, 0, 0)


def test_joined_checksums():
    rng = random.Random(4)
    pairs = [(rng.randbytes(rng.randrange(9)), rng.randbytes(rng.choice([0, 1, 7, 300]))) for _ in range(50)]
    crc = [np.array([zlib.crc32(p[side]) for p in pairs], np.uint32) for side in (0, 1)]
    joined = importance.joined_crc(*crc, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_counting(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "ROWS_PER_RANGE", 7)
    texts, target = texts_of(5, 90), ["b, e!", "É-é c", None, "e e e"]
    found = importance.resample(table(spark, texts.items()), spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"),
                                percent=30, longest=longest, buckets=50, fewest_words=5).collect()

    def runs(text):
        w = brute.benchmark_words(text)
        return [zlib.crc32(" ".join(w[i:i + k]).encode()) % 50 for k in range(1, longest + 1) for i in range(len(w) - k + 1)]

    features = {d: runs(t) for d, t in texts.items()}
    s, t = Counter(b for f in features.values() for b in f), Counter(b for x in target for b in runs(x))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected = {}
    for d, f in features.items():
        h = int(sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        expected[d] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((d for d in texts if len(brute.benchmark_words(texts[d])) >= 5), key=lambda d: (-expected[d][2], d))
    for rank, d in enumerate(able[:len(able) * 30 // 100], 1):
        expected[d][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == expected
    assert importance.resample(table(spark, []), table(spark, [])).count() == 0


def runs_by_walking(words, shortest=24):
    """Every run, by comparing all words at every lag; the smallest lag of a stretch is its period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(shortest, 3 * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_periodic_runs_equal_walking_every_lag(spark):
    rng, texts = random.Random(6), {}
    for d in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            period = rng.choices("abcd" if d % 2 else "ab", k=rng.randrange(1, 40))
            parts += (period * 8)[:rng.randrange(150)] + rng.choices("abx", k=rng.randrange(4))
        texts[d] = "\n".join(parts)
    texts |= {200: None, 201: "", 202: "a " * 23, 203: "a " * 24, 204: "a " * 5000, 205: "a b " * 11 + "a", 206: "x " + "a b c " * 8}
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(table(spark, texts.items())).collect()}
    assert found.keys() == texts.keys()
    for d, text in texts.items():
        words = WORDS.findall(text or "")
        runs = runs_by_walking(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in found[d].runs] == runs, text
        assert (found[d].n_words, found[d].kept) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert sum(len(r.runs) for r in found.values()) > 150
    assert periodic_runs.collapse_runs(table(spark, [])).count() == 0
