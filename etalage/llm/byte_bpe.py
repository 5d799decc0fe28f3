"""Byte-level BPE by dynamic programming over prefixes.

The BPE encoding of a byte string ends in exactly one token, and taking that
token away leaves the encoding of the shorter prefix. So one last token per
prefix describes the encodings of all prefixes at once. A prefix's last token
is the one that ends there, is its own encoding, and stays apart from the last
token before it when both are encoded together.

Appending bytes extends the table without touching what is there, and an edit
only recomputes the table from the edited place on.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How text is cut before encoding, as the published vocabularies expect it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 3 << 17
TEXTS_AT_ONCE = 1000
_WHITE_RUN = re.compile(r"\s\s")


def _by_id(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _joined(tokens: list[bytes], packed: bytes) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def make_room(cache: dict, most: int) -> None:
    """Drop the older half of a cache that has grown beyond `most` entries."""
    if len(cache) > most:
        for key in list(islice(cache, len(cache) // 2)):
            del cache[key]


class BytePairEncoder:
    """Encodes pieces and texts by the ranks of a vocabulary ({token bytes: id})."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token_bytes = _by_id(ranks)
        self.split = regex.compile(pattern).findall
        self.scan = regex.compile(pattern)
        self._stands: dict[int, bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self._apart: dict[int, bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        # Tokens read backwards: a step table from (node, byte) to node, and the token ending at each node.
        self._step: dict[int, int] = {}
        self._token_at: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in reversed(token):
                key = node << 8 | byte
                if key not in self._step:
                    self._step[key] = len(self._token_at)
                    self._token_at.append(-1)
                node = self._step[key]
            self._token_at[node] = rank

    def merged(self, piece: bytes, stop: int = 1) -> list[int]:
        """The defining procedure: merge the adjacent pair of lowest rank until none, or `stop` parts, are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > stop:
            rank, at = min((self.ranks.get(a + b, len(self.token_bytes)), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.token_bytes):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _is_own_encoding(self, token: int) -> bool:
        if token not in self._stands:
            self._stands[token] = self.merged(self.token_bytes[token]) == [token]
        return self._stands[token]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at one edge of a token while it is being merged: the parts from its
        outermost byte up to itself, each with the rank of the merge that ends it.
        side 0 is the left edge, 1 the right one."""
        if (token, side) not in self._edges:
            piece, parts = self.token_bytes[token], []
            if len(piece) > 1:
                halves = self.merged(piece, 2)
                parts = self._edge(halves[side], side)
                parts = [*parts[:-1], (parts[-1][0], token)]
            self._edges[token, side] = [*parts, (piece, float("inf"))]
        return self._edges[token, side]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding the bytes of both tokens together gives these two tokens.

        They stay apart unless, at some time, the parts on either side of the
        boundary would merge with each other before they merge away from it. Of
        merges of one rank, the leftmost comes first.
        """
        before, after = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_ends and across <= b_ends:
                return False
            if a_ends <= b_ends:
                i += 1
                if i == len(before):
                    return True
            else:
                j += 1

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete the table of last tokens for every prefix of piece; last holds those already known."""
        step, token_at, apart = self._step, self._token_at, self._apart
        make_room(apart, CACHED_PIECES)
        for end in range(len(last) + 1, len(piece) + 1):
            node, at, ending = 0, end, []
            while at and (node := step.get(node << 8 | piece[at - 1], 0)):
                at -= 1
                if token_at[node] >= 0:
                    ending.append((at, token_at[node]))
            for at, token in reversed(ending):
                if not at:
                    fits = self._is_own_encoding(token)
                elif (fits := apart.get(pair := last[at - 1] << 32 | token)) is None:
                    fits = apart[pair] = self._is_own_encoding(token) and self._stay_apart(last[at - 1], token)
                if fits:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks some single bytes")
        return last

    def read(self, last: list[int]) -> list[int]:
        """The encoding of the whole piece that a table describes."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.token_bytes[ids[-1]])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """A piece that is itself in the vocabulary is one token, whatever merging would give."""
        return [self.ranks[piece]] if piece in self.ranks else self.read(self.extend(piece, []))

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in byte order, so that each begins with the table of the prefix it shares with the last."""
        before, table = b"", []
        for raw, piece in sorted((p.encode("utf-8", "replace"), p) for p in pieces.difference(self._pieces)):
            if raw in self.ranks:
                ids = [self.ranks[raw]]
            else:
                same = min(len(before), len(raw))
                while before[:same] != raw[:same]:
                    same -= 1
                before, table = raw, self.extend(raw, table[:same])
                ids = self.read(table)
            self._pieces[piece] = np.array(ids, "<u4").tobytes()

    def packed(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Cutting always starts a new piece at a lone space, so a text without runs
        of white space is looked up by its space-separated words; other texts are
        cut by the pattern as a whole.
        """
        make_room(self._pieces, CACHED_PIECES)
        make_room(self._words, CACHED_PIECES)
        words = [None if _WHITE_RUN.search(t) else t.split(" ") for t in texts]
        cut = {i: self.split(t) for i, (t, w) in enumerate(zip(texts, words)) if w is None}
        new = {w: self.split(" " + w) for w in set().union(*(w[1:] for w in words if w)).difference(self._words)}
        heads = [self.split(w[0]) if w else () for w in words]
        self._learn(set().union(*new.values(), *cut.values(), *heads))
        piece, word = self._pieces.__getitem__, self._words
        for w, parts in new.items():
            word[w] = b"".join(map(piece, parts))
        return [b"".join(map(piece, cut[i])) if w is None else
                b"".join([*map(piece, heads[i]), *map(word.__getitem__, w[1:])]) for i, w in enumerate(words)]

    def decode(self, packed: bytes) -> bytes:
        return _joined(self.token_bytes, packed)


class EditableText:
    """A text with its encoding, kept exact under appends and edits without encoding it all again."""

    def __init__(self, encoder: BytePairEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self._ends: list[int] = []
        self._tables: list[list[int]] = []
        self.edit(0, 0, text)

    @property
    def ids(self) -> list[int]:
        out, start = [], 0
        for end, table in zip(self._ends, self._tables):
            piece = self.text[start:end].encode("utf-8", "replace")
            out += [self.encoder.ranks[piece]] if piece in self.encoder.ranks else self.encoder.read(table)
            start = end
        return out

    def append(self, more: str) -> None:
        self.edit(len(self.text), len(self.text), more)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace text[start:end] by new.

        Cutting looks at most two characters past a piece, so pieces that end
        well before the edit stay. After the edit, cutting goes on until it
        meets an old boundary; from there on the old pieces hold again.
        """
        keep = 0
        while keep < len(self._ends) and self._ends[keep] + 2 <= start:
            keep += 1
        shift = len(new) - (end - start)
        text = self.text[:start] + new + self.text[end:]
        old = {e + shift: i for i, e in enumerate(self._ends) if e >= end}
        at = self._ends[keep - 1] if keep else 0
        ends, tables, rest = self._ends[:keep], self._tables[:keep], len(self._ends)
        first = keep
        while at < len(text):
            if at >= start + len(new) and at in old:
                rest = old[at] + 1
                break
            stop = self.encoder.scan.match(text, at).end()
            piece = text[at:stop].encode("utf-8", "replace")
            known: list[int] = []
            if len(ends) == first < len(self._ends):
                # The first piece cut again mostly begins as before: keep the prefixes that both share.
                before = self.text[at:self._ends[first]].encode("utf-8", "replace")
                same = next((i for i, (a, b) in enumerate(zip(before, piece)) if a != b), min(len(before), len(piece)))
                known = self._tables[first][:same]
            ends.append(stop)
            tables.append(self.encoder.extend(piece, known))
            at = stop
        self._ends = ends + [e + shift for e in self._ends[rest:]]
        self._tables = tables + self._tables[rest:]
        self.text = text


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from the text of a .tiktoken file: one base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> BytePairEncoder:
    return BytePairEncoder(parse_ranks(data))


@lru_cache(maxsize=2)
def _token_bytes(data: bytes) -> list[bytes]:
    return _by_id(parse_ranks(data))


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(vocabulary: bytes, text: Column) -> Column:
    """Ids of each text, packed as little-endian unsigned 32-bit integers; a null text is empty.

    vocabulary is the content of a rank file (read_vocabulary), which travels with
    the task, so executors need no access to the file.
    """
    @F.pandas_udf("binary")
    def packed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary)
        for part in texts:
            yield pd.Series([ids for start in range(0, len(part), TEXTS_AT_ONCE) for ids in
                             encoder.packed([t or "" for t in part[start:start + TEXTS_AT_ONCE]])], dtype=object)

    return packed(text)


def encode_and_decode(vocabulary: bytes, text: Column) -> Column:
    """struct<ids, decoded> of each text: what encode and decode give, from one pass in one process."""
    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        for part in texts:
            ids = [ids for start in range(0, len(part), TEXTS_AT_ONCE) for ids in
                   encoder.packed([t or "" for t in part[start:start + TEXTS_AT_ONCE]])]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    return both(text)


def decode(vocabulary: bytes, packed: Column) -> Column:
    """Bytes behind packed ids; null ids give no bytes."""
    @F.pandas_udf("binary")
    def plain(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _token_bytes(vocabulary)
        for part in ids:
            yield pd.Series([_joined(tokens, i or b"") for i in part], dtype=object)

    return plain(packed)


def unpack(packed: Column) -> Column:
    """Packed ids as array<int>, for consumers that want a list column."""
    @F.pandas_udf("array<int>")
    def listed(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in ids:
            yield pd.Series([np.frombuffer(i or b"", "<u4").astype(np.int32) for i in part], dtype=object)

    return listed(packed)
