"""Token counts by byte-pair merging, without building token ids.

A text's count under a byte-pair vocabulary is its number of initial symbols
minus the number of merges. Merging works on a linked list of symbols and a
heap of adjacent pairs: the pair with the best rank goes first, the leftmost
one on ties. White space never joins the word before it, so words are merged
separately and the counts of recent words are remembered.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"  # how the vocabulary writes a space
COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class WordCounts(dict):
    """Token count of each word seen so far, of at most ``keep`` words.

    ``scores`` holds the vocabulary's pieces; the pair that makes the piece of
    the highest score merges first. A character outside the vocabulary counts
    one token per UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float], keep: int = 400_000):
        super().__init__()
        self.keep = keep
        self.ranks = {piece: -score for piece, score in scores.items()}
        self.joined = {p[i:i + 2] for p in scores for i in range(len(p) - 1)}
        # Punctuation, with all that merges with it: words end before and after these.
        marks, more = set(), set(string.punctuation + "\n")
        while more:
            marks |= more
            more = {c for pair in self.joined if SPACE not in pair and marks.intersection(pair)
                    for c in pair} - marks
        runs = re.escape("".join(sorted(marks)))
        self.words = re.compile(f"{SPACE}*(?:[^{SPACE}{runs}]+|[{runs}]+)|{SPACE}+").findall

    def __missing__(self, word: str) -> int:
        start, n = 0, 0
        pairs = list(map(add, word, word[1:]))
        if not self.joined.issuperset(pairs):
            # Two characters that are neighbours in no piece can never merge.
            for i, pair in enumerate(pairs, 1):
                if pair not in self.joined:
                    n += self[word[start:i]]
                    start = i
            n += self[word[start:]]
        elif pairs:
            n = self.merged(word, pairs)
        else:
            n = 1 if word in self.ranks else len(word.encode("utf-8", "replace"))
        if len(word) < 40:
            if len(self) >= self.keep:
                self.clear()
            self[word] = n
        return n

    def merged(self, word: str, pairs: list[str]) -> int:
        """Symbols left of a word whose neighbouring characters ``pairs`` can merge."""
        rank, size = self.ranks.get, len(word)
        stops = list(range(1, size + 1))  # where the symbol that starts here ends
        before = list(range(-1, size - 1))  # where the symbol to the left starts
        heap = [(r, i, i + 2) for i, r in enumerate(map(rank, pairs)) if r is not None]
        heapify(heap)
        n = size
        while heap:
            _, left, stop = heappop(heap)
            right = stops[left]
            if right >= stop or not right or stops[right] != stop:
                continue  # one of the two symbols has merged meanwhile
            stops[left], stops[right] = stop, 0
            n -= 1
            if stop < size:
                before[stop], end = left, stops[stop]
                if (r := rank(word[left:end])) is not None:
                    heappush(heap, (r, left, end))
            if left:
                left = before[left]
                if (r := rank(word[left:stop])) is not None:
                    heappush(heap, (r, left, stop))
        return n


_loaded: dict[str, WordCounts] = {}


def load_counts(model_path: str) -> WordCounts:
    """The vocabulary of a byte-pair ``.model`` file; read once per Python worker."""
    if model_path not in _loaded:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        _loaded[model_path] = WordCounts({
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        })
    return _loaded[model_path]


def text_tokens(counts: WordCounts, text: str) -> int:
    """Tokens of one text; a non-empty text starts with an extra space."""
    if not text:
        return 0
    return sum(map(counts.__getitem__, counts.words(SPACE + text.replace(" ", SPACE))))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    Reads the columns ``doc_id`` and ``text`` and ignores any others. A null
    text counts as empty: 0 bytes, 0 tokens. Repeated rows and null ids stay,
    one result row each. ``model_path`` must be readable on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = load_counts(model_path)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                n_bytes.append(len(text) if text.isascii() else len(text.encode()))
                n_tokens.append(text_tokens(counts, text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array([n > limit for n in n_tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    ids = docs["doc_id"].cast("long").alias("doc_id")
    return docs.select(ids, "text").mapInArrow(count, COUNT_SCHEMA)
