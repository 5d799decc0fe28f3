"""Plain restatements of what corpus operators compute, for comparison on small tables."""

from __future__ import annotations

import re


def kept_without_repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    """doc_id: words, removed words, kept text, with every window compared directly."""
    first: dict[tuple[str, ...], int] = {}
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    out = {}
    for d, w in words.items():
        gone = {i + k for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < d for k in range(window)}
        out[d] = len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)
    return out


def benchmark_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def shared_passages(texts: dict[int, str | None], items: dict[str, str | None],
                    window: int) -> dict[int, tuple[int, list[int], list[str]]]:
    """doc_id: words, hit positions, items found, with every window looked up directly."""
    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in items.items():
        w = benchmark_words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for d, text in texts.items():
        w, hits, found = benchmark_words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if here := windows.get(tuple(w[i:i + size])):
                    found |= here
                    hits |= set(range(i, i + size))
        out[d] = len(w), sorted(hits), sorted(found)
    return out
