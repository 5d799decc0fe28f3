"""Stretches of a document that repeat one sequence of words over and over.

Words `lag` apart that are equal lie on one diagonal of the document compared with
itself. A run that repeats its period at least three times shares 16 words or more with
itself at that lag, and always at least twice the period. So runs are sought in classes
of periods that double: the shortest overlap that a class guarantees is the length of
its seeds. A seed covers the whole period. It therefore comes again exactly one period
later and no sooner, and pairing each occurrence with the next one finds every run, so
that texts of one word repeated cost no more than others.

Seeds are extended along their diagonal. How far each lag has been covered is kept, and
seeds within that are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from etalage.llm.windows import hashes, prefix_sums, window_hashes

SHORTEST = 24       # words in a run
REPEATS = 3         # times that a run holds its period


def _seeds(words: np.ndarray, size: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Places whose next `size` words come again next after `least` to `most` words, those lags, and if anything comes again."""
    found = window_hashes(prefix_sums(words), size)
    order = np.argsort(found, kind="stable")
    again = np.flatnonzero(found[order[1:]] == found[order[:-1]])
    at, lag = order[again], order[again + 1] - order[again]
    near = np.flatnonzero((lag >= least) & (lag <= most))
    near = near[np.argsort(at[near])]
    return at[near], lag[near], len(again) > 0


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many items agree from the start; looks at blocks that double."""
    start, size, most = 0, 64, min(len(a), len(b))
    while start < most:
        different = a[start:min(start + size, most)] != b[start:min(start + size, most)]
        if different.any():
            return start + int(different.argmax())
        start, size = start + size, size * 2
    return most


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in an array of word hashes, by start and period.

    A run has at least `shortest` words and `repeats` times its smallest period, and no
    neighbouring word continues it. repeats must be 3 or more.
    """
    if repeats < 3:
        raise ValueError("seeds only cover a period that is repeated three times or more")
    size = min(max(shortest - q, (repeats - 1) * q) for q in range(1, shortest + 1))
    least, runs = 1, []
    covered: dict[int, int] = {}
    while size < len(words):
        places, lags, more = _seeds(words, size, least, size)
        for at, lag in zip(places.tolist(), lags.tolist()):
            if at < covered.get(lag, 0):
                continue
            covered[lag] = end = at + _agreement(words[at:], words[at + lag:])
            length = end - at + lag
            if length >= max(shortest, repeats * lag):
                runs.append((at, length, lag))
        if not more:
            break
        least, size = size + 1, size * 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """Each document with every run cut down to its first period.

    Returns doc_id, n_words, runs (start, length and period in words, by start and
    period) and kept, the remaining words joined by single spaces. Words are separated by
    ASCII white space. Where runs overlap, a word goes if any of them repeats it. Null
    and empty texts have no words; rows that repeat a doc_id or lack one are handled alike.
    """
    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            rows = []
            for text in part.text:
                words = (text or "").encode("utf-8", "replace").split()
                runs = periodic_runs(hashes(words), shortest, repeats) if len(words) >= shortest else []
                n = len(words)
                if runs:
                    keep = np.ones(n, bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                rows.append((n, [{"start": s, "length": length, "period": p} for s, length, p in runs], b" ".join(words).decode()))
            yield pd.DataFrame({"doc_id": part.doc_id} | dict(zip(("n_words", "runs", "kept"), zip(*rows))) if rows else
                               {"doc_id": [], "n_words": [], "runs": [], "kept": []})

    return documents.select("doc_id", "text").mapInPandas(
        collapse, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept string")
