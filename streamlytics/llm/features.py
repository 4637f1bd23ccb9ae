"""Hashed word n-grams of texts, shared by the text classifiers."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

TOKENS = re.compile(r"\w+|[^\w\s]+").findall
AGAIN = 0  # bucket of word pairs that the text has had before


class WordHashes(dict):
    """Hash of each token seen so far; words in capitals share one hash."""

    def __init__(self, keep: int = 300_000):
        super().__init__()
        self.keep = keep

    def __missing__(self, token: str) -> int:
        capitals = len(token) > 2 and token.isupper()
        value = crc32(b"\0capitals" if capitals else token.encode("utf-8", "replace"))
        if len(token) < 40:
            if len(self) >= self.keep:
                self.clear()
            self[token] = value
        return value


HASHES = WordHashes()


def text_features(text: str | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of the words and word pairs of one whole text.

    The weight is the square root of a bucket's share of all words and pairs.
    A pair that comes again counts in the bucket ``AGAIN`` instead.
    """
    tokens = TOKENS(text or "")
    words = np.fromiter(map(HASHES.__getitem__, tokens), np.uint64, len(tokens))
    pairs, times = np.unique(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:],
                             return_counts=True)
    repeated = int(times.sum()) - len(pairs)
    spread = np.concatenate([words * np.uint64(0xD6E8FEB86659FD93), pairs]) >> np.uint64(33)
    slots = np.append((spread % np.uint64(buckets - 1)).astype(np.uint32) + 1, np.uint32(AGAIN))
    ones = np.ones(len(slots))
    ones[-1] = repeated
    order = np.argsort(slots, kind="stable")
    slots, ones = slots[order], ones[order]
    first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
    return slots[first], np.sqrt(np.add.reduceat(ones, first) / max(1.0, ones.sum()))
