"""Fingerprints of documents from prefix polynomial hashes.

The prefix array of a text answers whether any two spans are equal, and finds how
far two places agree by binary search. A fingerprint keeps, for two span lengths,
the smallest span hash in each of a fixed number of slots. Equal texts have equal
fingerprints, and the share of equal slots estimates how many spans two texts have
in common.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalage.llm.ordered import map_with_next
from etalage.llm.windows import mix, powers, prefix_sums, window_hashes

SLOT_BITS = 6
SPANS = (6, 24)         # code points; the longer span tells long texts apart, the shorter one serves short texts
LONG_TEXT = 96
EMPTY = "----"


class PrefixHashes:
    """Prefix array of a text, for span questions in constant or logarithmic time."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.sums = prefix_sums(mix(points + np.uint64(1)))
        self.length = len(points)

    def span(self, start: int, end: int) -> int:
        """Hash of the content of text[start:end]."""
        return int((self.sums[end:end + 1] - self.sums[start:start + 1])[0] * powers(end + 1)[1, start:start + 1][0]) \
            if end > start else 0

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from the two places on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _slots(spans: np.ndarray) -> str:
    """Four hex digits of the smallest hash in each slot. The top bits of a hash choose its slot."""
    n, rest = 1 << SLOT_BITS, np.uint64(64 - SLOT_BITS)
    low = spans & np.uint64((1 << (64 - SLOT_BITS)) - 1)
    # Small hashes are enough to fill all slots of a long text, and save sorting the others.
    few = spans[low < np.uint64((1 << (64 - SLOT_BITS)) * 16 * n // len(spans))] if len(spans) > 32 * n else spans
    for some in (few, spans):
        some = np.sort(some)
        at = np.searchsorted(some, np.arange(n, dtype=np.uint64) << rest)
        ends = np.append(at[1:], len(some))
        if len(some) == len(spans) or (at < ends).all():
            break
    return "".join(f"{int(some[a]) & 0xFFFF:04x}" if a < b else EMPTY for a, b in zip(at, ends))


def fingerprint(text: str) -> str:
    """Fixed-form text fingerprint; an empty text has only empty slots."""
    array = PrefixHashes(text)
    sizes = SPANS if array.length >= LONG_TEXT else [max(1, min(SPANS[0], array.length // 4))]
    if not array.length:
        return EMPTY * (1 << SLOT_BITS)
    return "".join(_slots(window_hashes(array.sums, size)) for size in sizes)


def likeness(a: str, b: str) -> float:
    """Share of equal slots among those that either text fills, 0 to 1; the longest span length that both have counts."""
    width = 4 << SLOT_BITS
    if a == b:
        return 1.0
    start = min(len(a), len(b)) // width * width - width
    pairs = [(a[i:i + 4], b[i:i + 4]) for i in range(start, start + width, 4)]
    filled = [x == y for x, y in pairs if x != EMPTY or y != EMPTY]
    return sum(filled) / len(filled) if filled else 0.0


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it and the next document, and compare them.

    The edit replaces the last quarter of a text (rounded down, in code points) by
    as much of the beginning of the next document in doc_id order, or by all of it
    if it is shorter; the first document follows the last. Null texts count as empty.

    Returns doc_id, n_chars, edited_text's SHA-256 as edited_sha256, fingerprint,
    edited_fingerprint, and the likeness of the fingerprint to that of the edited
    text (near_edited) and of the next document (near_next).
    """
    def compare(part: pd.DataFrame, following: pd.DataFrame) -> pd.DataFrame:
        texts, nexts = part.text.tolist(), following.text.tolist()
        cut = [len(t) // 4 for t in texts]
        edited = [t[:len(t) - c] + n[:c] for t, n, c in zip(texts, nexts, cut)]
        own = [fingerprint(t) for t in [*texts, nexts[-1]]] if texts else []
        changed = [fingerprint(e) if c else f for e, c, f in zip(edited, cut, own)]
        return pd.DataFrame({
            "doc_id": part.doc_id, "n_chars": [len(t) for t in texts],
            "edited_sha256": [sha256(e.encode("utf-8", "replace")).hexdigest() for e in edited],
            "fingerprint": own[:-1], "edited_fingerprint": changed,
            "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
            "near_next": [likeness(a, b) for a, b in zip(own, own[1:])]})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_with_next(texts, ["doc_id", "text"], compare,
                         "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double", "fingerprints")
