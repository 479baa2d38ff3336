"""Statistics of a text that tell prose from junk, computed over the whole text."""

from __future__ import annotations

from operator import eq

import numpy as np

FEATURES = (
    "log_chars", "word_length", "upper_words", "distinct_words", "repeated_words", "log_words_per_line",
    "upper", "digits", "marks", "symbols", "bars", "spaces", "other_bytes", "distinct_pairs", "ends_marked",
)

# Byte classes: A-Z, 0-9, sentence marks, other ASCII symbols, vertical bar, white space, non-ASCII.
_CLASS = np.full(256, 7, dtype=np.int64)
_CLASS[33:127] = 3
_CLASS[97:123] = 7
_CLASS[65:91] = 0
_CLASS[48:58] = 1
_CLASS[[ord(c) for c in ".,;:!?'\"-()"]] = 2
_CLASS[ord("|")] = 4
_CLASS[[9, 10, 11, 12, 13, 32]] = 5
_CLASS[128:] = 6


def statistics(text: str | None) -> list[float]:
    """One value per name in FEATURES; an empty or missing text gives zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    shares = np.bincount(_CLASS, weights=counts, minlength=8) / len(raw)
    n, lines = len(words), text.count("\n") + 1
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(len(text)), sum(map(len, words)) / n, sum(map(str.isupper, words)) / n, len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n, np.log1p(n / lines), *shares[:7], pairs / max(n - 1, 1),
        sum(not w[-1].isalnum() for w in words) / n,
    ]


def statistics_table(texts) -> np.ndarray:
    return np.array([statistics(t) for t in texts], dtype=np.float32).reshape(-1, len(FEATURES))
