"""Benchmark passages inside documents, found by Wu-Manber search over words.

The patterns are windows of benchmark items. Of all windows of one length a
table gives, for any block of three words, how far the search may move on
before a window can end: blocks that no window holds let it skip most of a
document. Where the shift is zero, the bucket of that last block names the
windows to compare with the words that stand there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.words import item_blocks, words
from streamlytics.session import cut_lineage

ITEM_BYTES = 2_000_000  # text of the items searched for at a time, some 10,000 questions
FOUND = ("row long, doc_id long, n_words long, spans array<struct<start: int, end: int>>, "
         "items array<string>")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class WindowSearch:
    """All windows of one length: shifts by word block, and buckets by last block."""

    def __init__(self, length: int, windows: dict[tuple, set]):
        self.length, self.block = length, min(3, length)
        self.furthest = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                held = window[end - self.block:end]
                self.shifts[held] = min(length - end, self.shifts.get(held, self.furthest))
            self.buckets[window[-self.block:]][window] = items

    def find(self, text: list[bytes]) -> Iterator[tuple[int, set]]:
        """End of each occurrence in ascending order, with the items that hold the window."""
        end, shifts, furthest, block = self.length, self.shifts, self.furthest, self.block
        while end <= len(text):
            last = tuple(text[end - block:end])
            shift = shifts.get(last, furthest)
            if not shift:
                items = self.buckets[last].get(tuple(text[end - self.length:end]))
                if items:
                    yield end, items
            end += shift or 1


def searches(items: list[tuple[str, bytes]], length: int) -> list[WindowSearch]:
    """One search for each window length: ``length``, and those of shorter items."""
    windows: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        held = words(text)
        size = min(length, len(held))
        for start in range(len(held) - size + 1 if size else 0):
            windows[size][tuple(held[start:start + size])].add(item)
    return [WindowSearch(size, found) for size, found in windows.items()]


def occurrences(text: list[bytes], patterns: list[WindowSearch]) -> tuple[list[tuple], list[str]]:
    """Runs of hit words as ``(start, end)``, and the items found."""
    spans, items = [], set()
    for search in patterns:
        for end, held in search.find(text):
            items |= held
            start = end - search.length
            if spans and spans[-1][0] <= start <= spans[-1][1]:
                start, end = spans[-1][0], max(end, spans.pop()[1])
            spans.append((start, end))
    return spans, list(items)


def covered(spans: Column) -> Column:
    """Words inside any of the spans, which may overlap."""
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["upto"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["upto"], span["end"]).alias("upto"))

    return F.aggregate(F.array_sort(spans), nothing, add, lambda seen: seen["n"])


def find_benchmark(docs: DataFrame, items: DataFrame, length: int = 10,
                   item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated`` of every row of ``docs``.

    A window is ``length`` consecutive words of an item; an item of fewer words
    is one window. ``n_hit`` counts the document's words inside any occurrence
    of a window, ``items`` lists the ids of the items found, as sorted text.
    Null and empty texts have no words. Repeated rows and null ids stay, one
    result row each; items without an id or words are never found, and all
    texts under one item id count as that item. Other columns are not read.

    Items are searched for in blocks of ``item_bytes`` of text. With more than
    one block, each reads all documents, and what they find is put together.
    """
    rows = docs.select(F.lit(0).cast("long").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text"))

    def search(block: DataFrame) -> DataFrame:
        held = [(str(row["item_id"]), bytes(row["text"])) for row in block.collect()]
        shared = docs.sparkSession.sparkContext.broadcast(held)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            patterns = searches(shared.value, length)
            for batch in batches:
                sizes, spans, items = [], [], []
                for text in batch.column("text"):
                    text = words(text.as_py())
                    at, found = occurrences(text, patterns)
                    sizes.append(len(text))
                    spans.append(at)
                    items.append(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))],
                    ["row", "doc_id", "n_words", "spans", "items"])

        return rows.mapInArrow(find, FOUND)

    blocks = item_blocks(items, item_bytes)
    if len(blocks) == 1:
        found = search(blocks[0])
    else:
        # Numbers that stay with their rows, so that the findings of all blocks meet again.
        rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
        found = (
            reduce(DataFrame.unionAll, [cut_lineage(search(block)) for block in blocks])
            .groupBy("row", "doc_id", "n_words")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"),
                 F.flatten(F.collect_list("items")).alias("items")))
    n_hit = covered(F.col("spans"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"), (F.size("spans") > 0).alias("contaminated"))
