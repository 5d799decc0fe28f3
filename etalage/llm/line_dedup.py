"""Lines that repeat an earlier line, exactly or within two edits.

If two lines differ by at most t edits and one is cut into t + 1 segments, some
segment is left whole, and stands in the other line near the same place. So each
different line is indexed by its segments under its length, and looks up those
substrings of its own that could be such a segment in a line of its length or up to
t shorter. Lines that meet in some segment are verified by edit distance,
computed on a narrow band around the diagonal with one bit per cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalage.llm.near_duplicates import SIMILARITY, text_similarity
from etalage.llm.storage import stored

EDITS = 2
SHORTEST = 20           # characters; shorter lines only repeat exactly
BLOCK = 512             # lines with a common segment that are compared at once with as many others


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most `edits` insertions, deletions and replacements turn a into b.

    Bit d of reach[e] says that, at this character of a, the diagonal shifted by
    d - edits is reached with at most e edits. A step takes all diagonals at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = _shared(a, b)
    a, b = a[start:], b[start:]
    end = _shared(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    every = (1 << 2 * edits + 1) - 1
    reach = [((1 << min(e, len(b)) + 1) - 1) << edits for e in range(edits + 1)]
    for i, c in enumerate(a):
        first = max(0, i - edits)
        near = b[first:i + edits + 1]
        inside = ((1 << len(near)) - 1) << first - i + edits
        match = sum(1 << k for k, d in enumerate(near, first - i + edits) if c == d)
        fewer = fewer_before = 0
        for e in range(edits + 1):
            before = reach[e]
            # Equal characters; or one edit more: replace, leave out one of a, take in one of b.
            now = before & match | fewer_before & inside | fewer_before >> 1 | fewer << 1 & inside
            reach[e] = fewer = now & every
            fewer_before = before
        if not reach[edits]:
            return False
    return bool(reach[edits] >> len(b) - len(a) + edits & 1)


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, most = 0, min(len(a), len(b))
    while low < most and a[low:low + 256] == b[low:low + 256]:
        low += 256
    while low < most and a[low] == b[low]:
        low += 1
    return min(low, most)


def _segment_keys(line: str, length: str, edits: int) -> tuple[Column, Column]:
    """Hashes a line is indexed under, and hashes it looks up."""
    parts = edits + 1

    def segment(i: int, of: Column) -> tuple[Column, Column]:
        """Start (from 0) and length of segment i of a line of length `of`; the last ones take the remainder."""
        base, more = F.floor(of / parts).cast("int"), (of % parts).cast("int")
        extra = F.greatest(more - (parts - i), F.lit(0))
        return base * i + extra, base + (more > parts - 1 - i).cast("int")

    def key(i: int, of: Column, start: Column, size: Column) -> Column:
        return F.xxhash64(F.lit(i), of, F.substring(F.col(line), start + 1, size))

    own = F.col(length)
    index = [key(i, own, *segment(i, own)) for i in range(parts)]
    lookups = []
    for shorter in range(edits + 1):
        of = own - shorter
        for i in range(parts):
            start, size = segment(i, of)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                lookups.append(key(i, of, start + shift, size))
    return F.array(*index), F.array(*lookups)


def _letter_parities(line: str) -> int:
    """One bit per class of bytes: whether their number is odd. An edit of one character changes few of them."""
    odd = np.bincount(np.frombuffer(line.encode("utf-32-le", "replace"), "<u4") & 63, minlength=64) & 1
    return int(np.packbits(odd.astype(np.uint8)).view(np.int64)[0])


def _meeting_lines(lines: DataFrame, edits: int) -> DataFrame:
    """(line_id, key, asks) of lines that meet another one in a segment: indexed under the key, or asking for it."""
    index, lookups = _segment_keys("line", "_length", edits)
    indexed = lines.select("line_id", F.explode(index).alias("key"))
    asked = lines.select("line_id", F.explode(F.array_distinct(lookups)).alias("key"))

    def meeting(some: DataFrame, others: DataFrame) -> DataFrame:
        others = others.withColumnRenamed("line_id", "other").hint("merge")
        return some.join(others, (some["key"] == others["key"]) & (some["line_id"] != others["other"]), "left_semi")

    asking = stored(meeting(asked, indexed).distinct(), "asking_lines")
    return stored(asking.withColumn("asks", F.lit(True))
                  .unionByName(meeting(indexed, asking).withColumn("asks", F.lit(False))).distinct(), "meeting_lines")


def _compare_cell(cell: list, edits: int) -> Iterator[tuple[int, int, int, int]]:
    """(line_id, n_links, document and number of the first neighbour) of the lines of a cell that have neighbours in it."""
    key, low, high = cell[0].key, cell[0].low, cell[0].high
    left, right = ([r for r in cell if r.block == side] for side in (low, high))
    parities = [np.array([_letter_parities(r.line) for r in rows], np.int64).view(np.uint64) for rows in (left, right)]
    maybe = np.bitwise_count(parities[0][:, None] ^ parities[1]) <= 2 * edits
    if low == high:
        maybe = np.triu(maybe, 1)
    keys = {r.line_id: (set(r.indexed), set(r.asked)) for r in cell}
    links: dict[int, list[tuple[int, int]]] = {}
    for i, j in np.argwhere(maybe).tolist():
        a, b = left[i], right[j]
        (a_indexed, a_asked), (b_indexed, b_asked) = keys[a.line_id], keys[b.line_id]
        # Lines that meet in several segments count under the first of these keys.
        if key == min(a_indexed & b_asked | b_indexed & a_asked, default=None) and within_edits(a.line, b.line, edits):
            links.setdefault(a.line_id, []).append((b.doc_id, b.line_no))
            links.setdefault(b.line_id, []).append((a.doc_id, a.line_no))
    for line_id, places in links.items():
        yield line_id, len(places), *min(places)


def _compare_cells(edits: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list = []
        for part in batches:
            found: list[tuple] = []
            for row in part.itertuples(index=False):
                if held and (row.key, row.low, row.high) != (held[0].key, held[0].low, held[0].high):
                    found += _compare_cell(held, edits)
                    held = []
                held.append(row)
            yield pd.DataFrame(found, columns=["line_id", "n_links", "doc_id", "line_no"])
        if held:
            yield pd.DataFrame(_compare_cell(held, edits), columns=["line_id", "n_links", "doc_id", "line_no"])
    return compare


def line_neighbours(lines: DataFrame, firsts: DataFrame, edits: int = EDITS, shortest: int = SHORTEST, block: int = BLOCK) -> DataFrame:
    """(line_id, n_links, near): how many other lines are within `edits` edits, and where the first of them stands.

    lines has (line_id, line), firsts the first place (doc_id, line_no) of each line_id.
    First, each line only learns whether it meets any other one in a segment. The few that
    do are dealt into blocks, and two blocks of lines with a segment in common are a
    cell that one task compares. Pairs, whose number grows with the square of such a group,
    are never written.
    """
    long = lines.where(F.char_length("line") >= shortest).withColumn("_length", F.char_length("line"))
    met = _meeting_lines(long, edits)
    # The ids grow with the corpus, so they are merged, never broadcast.
    keys = met.groupBy("line_id").agg(F.collect_set(F.when(~F.col("asks"), F.col("key"))).alias("indexed"),
                                      F.collect_set(F.when(F.col("asks"), F.col("key"))).alias("asked"))
    texts = stored(long.select("line_id", "line").join(met.select("line_id").distinct().hint("merge"), "line_id").dropDuplicates(["line_id"])
                   .join(firsts.select("line_id", "first.*").hint("merge"), "line_id").join(keys.hint("merge"), "line_id"), "meeting_texts")
    members = met.select("line_id", "key").distinct()
    blocks = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    placed = members.join(blocks.hint("merge"), "key").withColumn("block", F.pmod(F.xxhash64("line_id"), "blocks"))
    cells = (placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("line_id", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = (cells.join(texts.hint("merge"), "line_id").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
             .mapInPandas(_compare_cells(edits), "line_id bigint, n_links bigint, doc_id bigint, line_no int"))
    return found.groupBy("line_id").agg(F.sum("n_links").alias("n_links"), F.min(F.struct("doc_id", "line_no")).alias("near"))


def find_repeated_lines(documents: DataFrame, edits: int = EDITS, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, line_no, n_links, repeated, source) of every non-blank line of documents (doc_id, text).

    A line is repeated if the same line, or one within `edits` edits, comes earlier:
    in a smaller doc_id, or further up in the same document. n_links counts the
    different lines within reach, and source is the document with the earliest of them
    or of the line itself. Lines are told apart by a 64-bit hash. Null texts
    have no lines; documents without doc_id are left out.
    """
    lines = (documents.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .where("trim(line) <> ''").withColumn("line_id", F.xxhash64("line")))
    places = stored(lines.select("doc_id", "line_no", "line_id"), "line_places")
    firsts = places.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    nearby = stored(line_neighbours(lines.select("line_id", "line"), firsts, edits, shortest), "line_neighbours")
    known = firsts.join(nearby, "line_id", "left").select("line_id", F.least("first", "near").alias("first"), "n_links")
    return places.join(known, "line_id").select(
        "doc_id", "line_no", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.struct("doc_id", "line_no") > F.col("first")).alias("repeated"), F.col("first.doc_id").alias("source"))


def _without(text: str, gone: str) -> Column:
    """The text without the lines whose numbers are in gone; all of it if gone is null."""
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(gone, i)), "\n")
    return F.when(F.col(gone).isNull(), F.col(text)).otherwise(left)


def _copies(texts: DataFrame, repeated: DataFrame, gone: DataFrame, similarity: float) -> DataFrame:
    """Documents (_doc) similar to what is left of the earlier document that most of their repeated lines come from."""
    sources = (repeated.where("source < doc_id").groupBy("doc_id", "source").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("doc_id").agg(F.max(F.struct("n", "source")).getField("source").alias("source")))
    # The ids grow with the corpus, so they are merged, never broadcast.
    left = (texts.join(sources.select(F.col("source").alias("doc_id")).distinct().hint("merge"), "doc_id")
            .join(gone.hint("merge"), F.col("doc_id") == F.col("_doc"), "left")
            .select(F.col("doc_id").alias("source"), _without("text", "_gone").alias("left")))
    return (texts.join(sources.hint("merge"), "doc_id").join(left.hint("merge"), "source")
            .where(text_similarity("text", "left") >= similarity).select(F.col("doc_id").alias("_doc")).distinct())


def drop_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY, edits: int = EDITS,
                        shortest: int = SHORTEST) -> DataFrame:
    """documents without their repeated lines, however many; all columns and rows stay.

    Only a near-duplicate of one earlier document stays whole, since the near-duplicate
    join removes it altogether, and could not recognise the few lines left of it.
    """
    texts = documents.select("doc_id", "text")
    repeated = stored(find_repeated_lines(texts, edits, shortest).where("repeated").select("doc_id", "line_no", "source"),
                      "repeated_lines")
    gone = repeated.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("line_no").alias("_gone"))
    copies = stored(_copies(texts, repeated, gone, similarity), "copies_of_one")
    gone = gone.join(copies, "_doc", "left_anti")
    return (documents.join(gone, documents["doc_id"] == gone["_doc"], "left")
            .select(*[_without("text", "_gone").alias(c) if c == "text" else F.col(c) for c in documents.columns]))
