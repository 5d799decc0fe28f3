"""Removal of long passages that an earlier document already has.

A passage counts from 50 words on. Comparing every window of 50 words would move
more data than the corpus holds, so lengths double: windows of 25 words are compared
first, and only where they repeat are they extended to 50.

Of the 26 windows of half length inside a full one, the one with the smallest hash
stands for it. Equal full windows choose the same one, so a full window can only
repeat where the half that it chose repeats. Neighbouring windows mostly share
their choice, which leaves one row for about 14 words. Where the whole stretch of
windows behind a choice is equal too, all of them repeat; only the others are
compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalage.llm.storage import stored
from etalage.llm.windows import hashes, mix, powers, prefix_sums, window_hashes

WINDOW = 50
_POSITION_BITS = 28


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each `size` neighbours, by doubling the stretch that a minimum covers."""
    covered = 1
    n = len(values) - size + 1
    while covered * 2 <= size:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[:n], values[size - covered:][:n])


def stretches(text: str, window: int) -> tuple[np.ndarray, ...]:
    """Half windows chosen by the full windows of a text: hash, hash of the whole stretch, first and last full window."""
    words = text.encode("utf-8", "replace").split()
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    half = window // 2
    sums = prefix_sums(hashes(words))
    halves = window_hashes(sums, half)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    ranked = (halves & ~low) | np.arange(len(halves), dtype=np.uint64)
    chosen = (_sliding_min(ranked, window - half + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    at = chosen[first]
    whole = (sums[last + window] - sums[first]) * powers(len(sums))[1, first]
    return halves[at].view(np.int64), mix(whole + (at - first).astype(np.uint64)).view(np.int64), first, last


def _find_stretches(window: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = [stretches(t, window) for t in part.text]
            counts = [len(f[0]) for f in found]
            yield pd.DataFrame({"doc_id": np.repeat(part.doc_id.to_numpy(), counts)} | {
                c: np.concatenate(x) for c, x in zip(("half", "whole", "first", "last"), zip(*found))})
    return find


def _windows_of(window: int):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for doc_id, text, spans in zip(part.doc_id, part.text, part.spans):
                full = window_hashes(prefix_sums(hashes(text.encode("utf-8", "replace").split())), window).view(np.int64)
                at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
                yield pd.DataFrame({"doc_id": doc_id, "first": at, "full": full[at]})
    return each


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, first, last): ranges of windows, by their first word, whose words also start in a smaller doc_id."""
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    rows = stored(texts.mapInPandas(_find_stretches(window),
                                    "doc_id bigint, half bigint, whole bigint, first int, last int"), "passage_halves")
    repeated = (rows.groupBy("half").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                .where("least < most").select("half"))
    rows = stored(rows.join(repeated, "half"), "repeated_halves")
    owners = rows.groupBy("half", "whole").agg(F.min("doc_id").alias("owner"))
    rows = rows.join(owners, ["half", "whole"])
    alike = rows.where("doc_id > owner").select("doc_id", "first", "last")
    # Stretches that differ around a repeated half: compare their windows, for the first document with each stretch.
    varied = owners.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    open_rows = (rows.where("doc_id = owner").join(varied, "half")
                 .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    windows = stored(texts.join(open_rows, "doc_id")
                     .mapInPandas(_windows_of(window), "doc_id bigint, first int, full bigint"), "passage_windows")
    owners = windows.groupBy("full").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most")).where("owner < most")
    single = windows.join(owners, "full").where("doc_id > owner").select("doc_id", "first", F.col("first").alias("last"))
    return alike.unionByName(single)


def remove_repeated(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words of passages that also start in a document of smaller doc_id.

    Words are separated by ASCII white space. All windows are judged on the input,
    so what one document loses does not matter to others. Returns doc_id, n_words,
    n_removed and kept, the remaining words joined by single spaces. A null text has
    no words; a document without doc_id is compared with none and stays whole. doc_id
    stands for one text: rows that repeat it are judged alike.
    """
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(part.text, part.spans):
                words = (text or "").encode("utf-8", "replace").split()
                keep = np.ones(len(words), bool)
                for s in spans if spans is not None else ():
                    keep[s["first"]:s["last"] + window] = False
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                left = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
                kept.append(b" ".join(left).decode())
            yield pd.DataFrame({"doc_id": part.doc_id, "n_words": total, "n_removed": removed, "kept": kept})

    spans = (repeated_windows(documents, window)
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    return (documents.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInPandas(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))
