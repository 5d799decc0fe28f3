"""Log-probabilities of texts under an n-gram model of the corpus.

The model is a weighted automaton. A state stands for the last words read, as many as the
corpus has together. It has an arc for every word that followed them there, and a failure
arc to the state of one word less, whose weight is the probability left for other words.
Reading a text from left to right, one state is carried along and weights are added up.

The n-grams of a large corpus fit no single machine. So texts are cut into chunks, and
each chunk asks for the counts of its own n-grams only: all counts of one range of hashes
are added up in one task, which answers every chunk that asked. A chunk then builds the
part of the automaton that its texts can reach. Frequent n-grams reach that task once
per chunk, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalage.llm.storage import stored
from etalage.llm.windows import hashes, mix

ORDER = 2                       # words in an n-gram, at most 3
PRIOR = 50.0                    # occurrences of a history that count as much as the shorter history's opinion
TOKENS_PER_CHUNK = 1 << 19
TOKENS_PER_RANGE = 1 << 22
ADDED = 0.1                     # what the base score adds to each count
_START, _END, _SIZE_BITS = np.uint64(1), np.uint64(2), np.uint64(3)


class Corpus(NamedTuple):
    """Sums over all documents to learn from: words with end marks, different ones, and those seen once and twice."""
    tokens: int
    types: int
    once: int
    twice: int


def _packed(values: np.ndarray) -> bytes:
    """Unsigned integers, compressed; the lowest bytes of all of them come first, then the next ones."""
    return bytes([values.itemsize]) + zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), 1)


def _unpacked(data: bytes) -> np.ndarray:
    rows = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(rows.T).view(f"<u{data[0]}").ravel()


def _packed_counts(values: np.ndarray) -> bytes:
    return _packed(values.astype(np.min_scalar_type(int(values.max(initial=0)))))


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of documents: the hashes of their different words, and each word as a position among those."""
    chunk = TaskContext.get().partitionId() << 32
    for part in batches:
        doc_ids = [None if pd.isna(i) else int(i) for i in part.doc_id]
        trains = [t is not None and bool(t) for t in part.train]
        start, words, lengths = 0, [], []
        for end, text in enumerate(part.text, 1):
            more = (text or "").encode("utf-8", "replace").lower().split()
            words += more
            lengths.append(len(more))
            size = len(words) + len(lengths)
            if size < TOKENS_PER_CHUNK and end < len(part):
                continue
            place = {w: i for i, w in enumerate(dict.fromkeys(words))}
            yield pd.DataFrame({
                "chunk": [chunk], "doc_ids": [doc_ids[start:end]], "trains": [trains[start:end]], "lengths": [lengths],
                "n_tokens": [size], "n_train": [sum(n + 1 for n, t in zip(lengths, trains[start:end]) if t)],
                "words": [hashes(list(place)).tobytes()],
                "places": [_packed(np.fromiter(map(place.__getitem__, words), np.uint32, len(words)))]})
            chunk, start, words, lengths = chunk + 1, end, [], []


class ChunkGrams:
    """The different n-grams of up to `order` words in a chunk.

    A document is a start mark, its words and an end mark. keys are the hashes of the
    n-grams in ascending order, with their number of words in the lowest bits (0 for
    the start mark alone). at[k] tells for each place which n-gram of k + 1 words ends
    there; -1 where there are not as many words.
    """

    def __init__(self, words: bytes, places: bytes, lengths: np.ndarray, order: int):
        sizes = np.asarray(lengths, np.int64) + 2
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        word = np.zeros(int(sizes.sum()), np.uint64)
        word[self.starts], word[self.ends - 1] = _START, _END
        between = np.ones(len(word), bool)
        between[self.starts] = between[self.ends - 1] = False
        word[between] = np.frombuffer(words, np.uint64)[_unpacked(places)]
        word = mix(word)
        inside = np.ones(len(word), bool)
        gram, keys, valid = word, [gram_key(word, 1)], [inside]
        keys[0][self.starts] &= ~_SIZE_BITS
        for size in range(2, order + 1):
            gram = mix(np.roll(gram, 1) * np.uint64(0x9E3779B97F4A7C15) + word)
            inside = np.roll(inside, 1)
            inside[self.starts] = False
            keys.append(gram_key(gram, size))
            valid.append(inside)
        self.keys, found = np.unique(np.concatenate([k[v] for k, v in zip(keys, valid)]), return_inverse=True)
        self.at = np.full((order, len(word)), -1, np.int64)
        self.at[np.stack(valid)] = found

    def counts(self, trains: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the documents to learn from."""
        at = self.at[:, np.asarray(trains, bool)[self.document]]
        return np.bincount(at[at >= 0], minlength=len(self.keys))


def gram_key(gram: np.ndarray, size: int) -> np.ndarray:
    return gram & ~_SIZE_BITS | np.uint64(size)


def _ask(order: int, ranges: int):
    """Each chunk's n-grams and their counts, cut by ranges of the hashes."""
    borders = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for row in part.itertuples():
                grams = ChunkGrams(row.words, row.places, row.lengths, order)
                counts = grams.counts(row.trains)
                cuts = np.concatenate([[0], np.searchsorted(grams.keys, borders), [len(counts)]])
                spans = [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                yield pd.DataFrame({
                    "range": [r for r, _, _ in spans], "chunk": row.chunk,
                    "keys": [_packed(np.diff(grams.keys[a:b], prepend=np.uint64(0))) for _, a, b in spans],
                    "counts": [_packed_counts(counts[a:b]) for _, a, b in spans]})
    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """The total count of each n-gram for every chunk that asked. The first row also has the number of words seen."""
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in asked["keys"]]
    different, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate([_unpacked(c) for c in asked["counts"]])).astype(np.uint64)
    words = totals[different & _SIZE_BITS == 1]
    first = np.arange(len(asked)) == 0
    return pd.DataFrame({
        "chunk": asked["chunk"], "range": asked["range"],
        "counts": [_packed_counts(t) for t in np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])],
        "types": first * np.count_nonzero(words), "once": first * np.count_nonzero(words == 1),
        "twice": first * np.count_nonzero(words == 2)})


class BackoffAutomaton:
    """States and arcs for the n-grams of one chunk, from their counts in the whole corpus.

    State 0 has no history and an arc for every word, seen or not. n-gram g, if the corpus
    has it and it is shorter than the order, is state g + 1.
    """

    def __init__(self, grams: ChunkGrams, counts: np.ndarray, corpus: Corpus, prior: float = PRIOR):
        self.n, order = len(counts), len(grams.at)
        # What each word seen gives up for those never seen, by how many occur once and twice.
        discount = (corpus.once + 1) / (corpus.once + 2 * corpus.twice + 2)
        chance, states = np.ones(self.n), np.zeros(self.n, np.int64)
        failure, left_over = np.zeros(self.n + 1, np.int64), np.ones(self.n + 1)
        self.arcs: dict[int, int] = {}
        for size, at in enumerate(grams.at, 1):
            gram, where = np.unique(at, return_index=True)
            gram, where = gram[gram >= 0], where[gram >= 0]
            count, token = counts[gram], grams.at[0][where]
            if size == 1:
                source = shorter = np.zeros(len(gram), np.int64)
                if corpus.tokens:
                    chance[gram] = np.where(count > 0, count - discount, discount * corpus.types) / corpus.tokens
                known = np.ones(len(gram), bool)
            else:
                history, suffix = grams.at[size - 2][where - 1], grams.at[size - 2][where]
                source, shorter = states[history], states[suffix]
                chance[gram] = (count + prior * chance[suffix]) / (counts[history] + prior)
                known = count > 0
            states[gram] = np.where((count > 0) & (size < order), gram + 1, shorter)
            failure[gram + 1], left_over[gram + 1] = shorter, prior / (count + prior)
            self.arcs.update(zip((source * self.n + token)[known].tolist(), gram[known].tolist()))
        self.start = int(states[grams.at[0][0]])
        self.weight, self.target = np.log10(chance).tolist(), states.tolist()
        self.failure, self.failure_weight = failure.tolist(), np.log10(left_over).tolist()

    def read(self, tokens: list[int]) -> float:
        """Log-probability (base 10) of the words of a document and its end."""
        arcs, n, weight, target = self.arcs, self.n, self.weight, self.target
        total, state = 0.0, self.start
        for token in tokens:
            while (arc := arcs.get(state * n + token)) is None:
                total += self.failure_weight[state]
                state = self.failure[state]
            total += weight[arc]
            state = target[arc]
        return total


def _score(order: int, corpus: Corpus, prior: float):
    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = chunk.iloc[0]
        grams = ChunkGrams(row.words, row.places, row.lengths, order)
        counts = np.concatenate([_unpacked(c) for c in answers.sort_values("range").counts]).astype(np.int64)
        automaton = BackoffAutomaton(grams, counts, corpus, prior)
        tokens = grams.at[0]
        seen = counts[tokens]
        base = np.log10((seen + ADDED) / (corpus.tokens + ADDED * (corpus.types + 1)))
        base[grams.starts] = seen[grams.starts] = 0
        return pd.DataFrame({
            "doc_id": pd.array(list(row.doc_ids), "Int64"), "n_tokens": np.asarray(row.lengths, np.int64) + 1,
            "n_known": np.bincount(grams.document, seen > 0).astype(np.int64), "base_score": np.bincount(grams.document, base),
            "score": [automaton.read(tokens[a + 1:b].tolist()) for a, b in zip(grams.starts, grams.ends)]})
    return score


def score_texts(documents: DataFrame, train: Column, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Score documents (doc_id, text) by a model of the texts for which `train` holds.

    Words are separated by ASCII white space and A-Z count as small. Each document ends
    with a mark that counts as a token. Returns doc_id, n_tokens, n_known (tokens that the
    texts to learn from have), train_tokens (all of theirs), base_score (from single words,
    0.1 added to each count) and score, both log-probabilities to base 10. All words never
    seen share one probability. Null and empty texts are just an end. Rows without doc_id
    and rows that repeat one are scored like others; a null `train` counts as false.
    """
    if not 1 <= order <= 3:
        raise ValueError("an n-gram has one to three words")
    chunks = stored(documents.select("doc_id", "text", train.alias("train")).mapInPandas(
        _encode, "chunk bigint, doc_ids array<bigint>, trains array<boolean>, lengths array<int>, "
                 "n_tokens bigint, n_train bigint, words binary, places binary"), "text_chunks")
    sizes = chunks.agg(F.sum("n_tokens"), F.sum("n_train")).first()
    ranges = (sizes[0] or 0) // TOKENS_PER_RANGE + 1
    answers = stored(chunks.select("chunk", "trains", "lengths", "words", "places")
                     .mapInPandas(_ask(order, ranges), "range int, chunk bigint, keys binary, counts binary")
                     .groupBy("range").applyInPandas(_answer, "chunk bigint, range int, counts binary, "
                                                              "types bigint, once bigint, twice bigint"), "gram_counts")
    words = answers.agg(F.sum("types"), F.sum("once"), F.sum("twice")).first()
    corpus = Corpus(sizes[1] or 0, *(n or 0 for n in words))
    scored = chunks.drop("trains").groupBy("chunk").cogroup(answers.select("chunk", "range", "counts").groupBy("chunk")).applyInPandas(
        _score(order, corpus, prior), "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(corpus.tokens).cast("bigint"))
