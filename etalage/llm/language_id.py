"""Language of a text by cross-parsing against labelled text.

A text is cut, from left to right, into the longest phrases that occur somewhere in
a language's sample text. The language that needs the fewest phrases per character
explains the text best. A suffix automaton of the sample holds all of its
substrings, so a phrase grows by one transition per character and ends where there
is none.

Automata become packed transition tables, and many stretches of text walk them side by
side. Long texts are parsed whole, in stretches; the cuts between stretches are the
same for every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
EXCERPT = 400
STRETCH = 256
CHARS_AT_ONCE = 1 << 22
_END, _GAP, _OTHER = 0, 1, 2        # symbols: past the end, anything but letters, letters no sample has


def language_samples(labelled: DataFrame, chars: int = 40_000) -> dict[str, str]:
    """At most `chars` characters of sample text per language, from labelled (doc_id, text, lang) rows.

    Whole texts are cut into excerpts of 400 characters, and each language keeps the
    chars / 400 excerpts with the smallest hashes: all of them while they fit, else a spread
    over all places of all its texts. Texts only travel once the excerpts are chosen. Rows
    without text or language are left out.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", "text")
    parts = F.sequence(F.lit(0), F.greatest(F.ceil(F.length("text") / EXCERPT).cast("int") - 1, F.lit(0)))
    places = known.select("lang", "doc_id", F.explode(parts).alias("part"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "part"), "doc_id", "part")
    chosen = places.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(1, chars // EXCERPT))
    rows = (known.join(F.broadcast(chosen), ["lang", "doc_id"])
            .select("lang", "place", F.col("text").substr(F.col("part") * EXCERPT + 1, F.lit(EXCERPT))).distinct().collect())
    found: dict[str, list[str]] = {}
    for lang, _, excerpt in sorted(rows):
        found.setdefault(lang, []).append(excerpt)
    return {lang: "\n".join(parts) for lang, parts in found.items()}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = steps[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
        last = new
    return steps


class Transitions:
    """An automaton's transitions, packed into one row of cells.

    The transition of a state for a symbol lies in cell base[state] + symbol if that cell
    names the state as its owner; otherwise there is none. So memory grows with the
    transitions, however many letters the languages have.
    """

    def __init__(self, steps: list[dict[int, int]], width: int):
        self.base = np.zeros(len(steps), np.int32)
        cells: dict[int, tuple[int, int]] = {}
        # States that branch go first, each at or after the one before; the many with one transition fill the gaps.
        base, free = 0, width
        for state in sorted(range(len(steps)), key=lambda s: -len(steps[s])):
            step = steps[state]
            if len(step) == 1:
                while free in cells:
                    free += 1
                base = free - min(step)
            while any(base + symbol in cells for symbol in step):
                base += 1
            self.base[state] = base
            cells.update((base + symbol, (state, target)) for symbol, target in step.items())
        size = max(cells, default=0) + width + 1
        self.owner, self.target = np.full(size, -1, np.int32), np.zeros(size, np.int32)
        places = np.fromiter(cells, np.int64, len(cells))
        self.owner[places] = [state for state, _ in cells.values()]
        self.target[places] = [target for _, target in cells.values()]

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Next states; -1 where there is no transition."""
        cell = self.base[state] + symbol
        return np.where(self.owner[cell] == state, self.target[cell], -1)


class LanguageParser:
    """Counts phrases of texts against each language's sample."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for s in samples.values() for c in s.lower() if c.isalpha()})
        self.symbol = np.full(0x110000, _GAP, np.int32)
        points = np.arange(0x110000, dtype="<u4")
        points[0xD800:0xE000] = 0
        every = points.tobytes().decode("utf-32-le")
        self.symbol[np.fromiter(map(str.isalpha, every), bool, len(every))] = _OTHER
        for i, letter in enumerate(letters, 3):
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    self.symbol[ord(form)] = i
        self.width = len(letters) + 3
        self.tables = [self._table(samples[lang]) for lang in self.languages]

    def _symbols(self, text: str) -> np.ndarray:
        found = self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
        gap = found == _GAP
        gap[1:] &= gap[:-1].copy()
        gap[:1] = False
        return found[~gap]

    def _table(self, sample: str) -> Transitions:
        steps = suffix_automaton(self._symbols(sample).tolist())
        return Transitions([{c: target for c, target in step.items() if c != _OTHER} for step in steps], self.width)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases per text and language, symbols per text, and whether a text has a letter."""
        symbols = [self._symbols(t) for t in texts]
        lanes = [-(-len(s) // STRETCH) for s in symbols]
        grid = np.zeros(sum(lanes) * STRETCH, np.int32)
        start = 0
        for s, n in zip(symbols, lanes):
            grid[start:start + len(s)] = s
            start += n * STRETCH
        columns = np.ascontiguousarray(grid.reshape(-1, STRETCH).T)
        owner = np.repeat(np.arange(len(texts)), lanes)
        counts = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            every = np.arange(self.width, dtype=np.int32)
            begin = np.maximum(table.follow(np.zeros_like(every), every), 0)
            state, ended = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for column in columns:
                following = table.follow(state, column)
                stop = (following < 0) & (column != _END)
                ended += stop
                state = np.where(following < 0, begin[column], following)
            counts[:, k] = np.bincount(owner, ended, len(texts))
        return counts, np.array([len(s) for s in symbols]), np.array([bool((s > _GAP).any()) for s in symbols])

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text, and how clearly it beats the runner-up (0 to 1; 1 with one language only).

        Ties go to the language that sorts first. A text without letters is `und` with score 0.
        """
        counts, _, letters = self.phrases(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        best = counts.argmin(1)
        ordered = np.sort(counts, 1)
        score = 1 - ordered[:, 0] / ordered[:, 1].clip(1) if len(self.languages) > 1 else np.ones(len(texts))
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)],
                np.where(letters, score, 0.0).tolist())


@lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str], ...]) -> LanguageParser:
    return LanguageParser(dict(samples))


def predict_language(samples: dict[str, str], text: Column) -> Column:
    """struct<lang, score> of each text; null texts are `und`."""
    packed = tuple(sorted(samples.items()))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = _parser(packed)
        for part in batches:
            texts = [t or "" for t in part]
            found: list[tuple[str, float]] = []
            start = size = 0
            for end, t in enumerate(texts, 1):
                size += len(t)
                if size >= CHARS_AT_ONCE or end == len(texts):
                    found += zip(*parser.predict(texts[start:end]))
                    start, size = end, 0
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predict(text)
