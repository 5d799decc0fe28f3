"""Near-duplicate documents: Jaccard similarity of their five-word shingles, 0.8 or more.

Candidates come from a MinHash LSH forest. Each tree groups the documents by a prefix
of a MinHash signature of its own. Prefixes are shortened until the chance that some
tree brings a similar pair together reaches the target recall. All documents of a group
are compared with each other on their full shingle sets. A large group is dealt into
blocks, and each pair of blocks is a cell that one task compares at once. A cell only
reports how many links each document has and which documents hang together, so the
pairs themselves, whose number grows with the square of a group, are never written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from etalage.llm.components import linked_classes
from etalage.llm.storage import stored
from etalage.llm.windows import hashes, mix, prefix_sums, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
TARGET_RECALL = 0.995
BLOCK = 512                 # documents of a group in one block, and
BLOCK_SHINGLES = 1 << 19    # their shingles, about
_AT_ONCE = 2048


def prefix_length(similarity: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix, from depth down to 1, at which some tree matches a pair with the wanted probability."""
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of runs of `size` words; a shorter text is one shingle, an empty one has none."""
    words = (text or "").encode("utf-8", "replace").split()
    return np.unique(window_hashes(prefix_sums(hashes(words)), min(size, len(words)))) if words else np.empty(0, np.uint64)


@F.pandas_udf(DoubleType())
def text_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard similarity of the shingles of two texts; 0 if neither has words."""
    out = []
    for x, y in zip(map(shingles, a), map(shingles, b)):
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / max(len(x) + len(y) - both, 1))
    return pd.Series(out, dtype=float)


def _signature(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of each random function over the shingles."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), _AT_ONCE):
        np.minimum(least, ((found[None, i:i + _AT_ONCE] ^ factors[:, :1]) * factors[:, 1:]).min(1), out=least)
    return least


def _describe(size: int, trees: int, prefix: int):
    factors = np.random.default_rng(11).integers(0, 1 << 64, (trees * prefix, 2), np.uint64) | np.uint64(1)
    tree = np.arange(1, trees + 1, dtype=np.uint64)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            rows = []
            for doc_id, text in zip(part.doc_id, part.text):
                found = shingles(text, size)
                if not len(found):
                    continue
                values = mix(_signature(found, factors)).reshape(trees, prefix)
                node = tree.copy()
                for k in range(prefix):
                    node = mix(node * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
                rows.append((doc_id, int(mix(found).sum().view(np.int64)), len(found), node.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "content", "size", "nodes"])
    return describe


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each set in `left` has in common with each in `right`, both being positions in sets."""
    place = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    several = np.bincount(place) > 1
    owner, place = owner[several[place]], (np.cumsum(several) - 1)[place[several[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(several.sum()), _AT_ONCE):
        i, j = np.searchsorted(place, [start, start + _AT_ONCE])
        has = np.zeros((len(sets), min(_AT_ONCE, place[-1] + 1 - start)), np.float32)
        has[owner[i:j], place[i:j] - start] = 1
        common += (has[left] @ has[right].T).astype(np.int64)
    return common


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        reached = np.array([i] if first[i] < 0 else [], int)
        while len(reached):
            first[reached] = i
            reached = np.flatnonzero(linked[reached].any(0) & (first < 0))
    return first


def _compare_cell(similarity: float):
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("doc_id")
        ids, nodes = cell.doc_id.to_numpy(), np.stack(cell.nodes.to_list())
        left, right = (np.flatnonzero(cell.block == cell[side]) for side in ("low", "high"))
        # A pair counts in the first tree that brings it together.
        new = ids[left][:, None] != ids[right]
        for t in range(cell.tree.iloc[0]):
            new &= nodes[left, t][:, None] != nodes[right, t]
        linked = np.zeros((len(ids), len(ids)), bool)
        if new.any():
            sets = [np.frombuffer(x, np.uint64) for x in cell.found]
            sizes = np.array([len(s) for s in sets])
            both = common_counts(sets, left, right)
            linked[np.ix_(left, right)] = new & (both / (sizes[left][:, None] + sizes[right] - both) >= similarity)
            linked |= linked.T
        n_links = linked.sum(1)
        found = pd.DataFrame({"doc_id": ids, "nearby": ids[_first_linked(linked)], "n_links": n_links})
        return found[n_links > 0]
    return compare


def _shingle_bytes(size: int):
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, size).tobytes() for t in texts], dtype=object)
    return packed


def _cells(members: DataFrame, block: int) -> DataFrame:
    """(doc_id, tree, node, block, low, high): the cells in which each document is compared, from (doc_id, size, tree, node).

    A group that has the same documents as one in an earlier tree has no new pairs and is left out.
    """
    groups = (members.groupBy("node").agg(F.min("tree").alias("tree"), F.count(F.lit(1)).alias("n"),
                                          F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
              .where("n > 1").groupBy("n", "who").agg(F.min(F.struct("tree", "node", "shingles")).alias("g"))
              .select("g.node", F.greatest(F.ceil(F.col("n") / block), F.ceil(F.col("g.shingles") / BLOCK_SHINGLES)).alias("blocks")))
    placed = members.join(groups.hint("merge"), "node").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return (placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .select("doc_id", "tree", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def join_similar(documents: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE, trees: int = TREES,
                 depth: int = DEPTH, recall: float = TARGET_RECALL, block: int = BLOCK) -> DataFrame:
    """(doc_id, class_id, n_links) of each document with similar others, from doc_id and text.

    Documents with the same shingles are copies; one of them, the owner, stands for
    all in the links. class_id is the smallest doc_id that links lead to, n_links
    the number of owners found similar. Documents without a similar one
    or a copy are left out, and so are those without words or doc_id.
    """
    prefix = prefix_length(similarity, trees, depth, recall)
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    described = stored(texts.mapInPandas(_describe(size, trees, prefix),
                                         "doc_id bigint, content bigint, size int, nodes array<bigint>"), "signatures")
    owners = described.groupBy("content", "size").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n"))
    copies = stored(described.select("doc_id", "content", "size").join(owners.where("n > 1"), ["content", "size"])
                    .select("doc_id", "owner"), "copies")
    alone = (described.join(copies.where("doc_id <> owner").select("doc_id").distinct(), "doc_id", "left_anti")
             .dropDuplicates(["doc_id"]))
    cells = stored(_cells(alone.select("doc_id", "size", F.posexplode("nodes").alias("tree", "node")), block), "cells")
    # The ids grow with the corpus, so they are merged, never broadcast.
    wanted = alone.select("doc_id", "nodes").join(cells.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    sets = stored(texts.join(wanted.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
                  .select("doc_id", "nodes", _shingle_bytes(size)("text").alias("found")), "shingle_sets")
    links = stored(cells.join(sets.hint("merge"), "doc_id").groupBy("node", "low", "high")
                   .applyInPandas(_compare_cell(similarity), "doc_id bigint, nearby bigint, n_links bigint"), "links")
    degree = links.groupBy(F.col("doc_id").alias("owner")).agg(F.sum("n_links").alias("n_links"))
    classes = (linked_classes(links.select(F.col("doc_id").alias("a"), F.col("nearby").alias("b")))
               .select(F.col("id").alias("owner"), "class_id").join(degree, "owner"))
    members = copies.unionByName(classes.select(F.col("owner").alias("doc_id"), "owner")).distinct()
    return (members.join(classes, "owner", "left")
            .select("doc_id", F.coalesce("class_id", "owner").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
