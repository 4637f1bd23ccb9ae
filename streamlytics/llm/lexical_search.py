"""The best documents for each query text by exact term weights, scored by bag.

Only the queries' terms matter, and many documents hold the same of them: copies,
boilerplate, texts with a few common words. So each document is first reduced to
its bag, the query terms with their counts, and its length class. Documents equal
in both form a class, which is scored once; its members then follow in the order
of their ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlytics.llm.words import item_blocks, words
from streamlytics.session import run_folder

ITEM_BYTES = 4_000_000  # text of the items ranked for at a time
CELLS = 4_000_000  # scores that a task holds at a time
PAIR = np.dtype([("term", "<i4"), ("tf", "<i4")])


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all bags, and for each the bag that it is in."""
    held = bags.to_pylist()
    sizes = [len(bag) // PAIR.itemsize for bag in held]
    return np.frombuffer(b"".join(held), PAIR), np.repeat(np.arange(len(held)), sizes)


class Postings:
    """For each term the items that hold it, and how often."""

    def __init__(self, texts: list[bytes]):
        self.terms: dict[bytes, int] = {}
        held = [Counter(self.terms.setdefault(w, len(self.terms)) for w in words(text)) for text in texts]
        flat = np.array([(term, item, times) for item, found in enumerate(held)
                         for term, times in found.items()], np.int64).reshape(-1, 3)
        flat = flat[np.argsort(flat[:, 0], kind="stable")]
        self.items, self.times = flat[:, 1].copy(), flat[:, 2].copy()
        self.starts = np.searchsorted(flat[:, 0], np.arange(len(self.terms) + 1))

    def scores(self, values: np.ndarray, terms: np.ndarray, bags: np.ndarray, n_bags: int,
               n_items: int) -> np.ndarray:
        """Sum of ``values`` for each bag and item that share a term, repeats included."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - first, sizes)
        total = np.zeros(n_bags * n_items, np.int64)
        np.add.at(total, np.repeat(bags * n_items, sizes) + self.items[at],
                  np.repeat(values, sizes) * self.times[at])
        return total.reshape(n_bags, n_items)


def document_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, bag``: terms of each document, and those of the vocabulary with their counts.

    A bag is a sorted sequence of term numbers and counts in 32 bits each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column("text"):
                text = words(text.as_py())
                held = Counter(map(number, text))
                held.pop(None, None)
                sizes.append(len(text))
                bags.append(np.array(sorted(held.items()), PAIR).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                ["doc_id", "n", "bag"])

    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(reduce_texts, "doc_id long, n long, bag binary").where("n > 0"))


def document_frequencies(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(_pairs(batch.column("bag"))[0]["term"], minlength=n_terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "df"])

    frequencies = np.zeros(n_terms, np.int64)
    counted = bags.select("bag").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df"))
    for term, df in counted.collect():  # at most the terms of one block of items
        frequencies[term] = df
    return frequencies


def _rank_block(docs: DataFrame, block: DataFrame, k: int) -> DataFrame:
    items = block.toArrow()
    ids, postings = items["item_id"].combine_chunks(), Postings(items["text"].to_pylist())
    folder = run_folder(docs.sparkSession, "bags")
    document_bags(docs, postings.terms).write.parquet(folder)
    bags = docs.sparkSession.read.parquet(folder)
    n_docs, n_words = bags.agg(F.count("*"), F.sum("n")).first()
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
                        for df in document_frequencies(bags, len(postings.terms)).tolist()], np.int64)

    # The first k members of each class of equal bags and lengths; equal hashes are checked.
    length = F.expr(f"25 + (75 * n * {n_docs}L) DIV {n_words or 1}L")
    same = ["class", "m", "bag"]
    members = Window.partitionBy(*same).orderBy("doc_id")
    classes = (
        bags.where("octet_length(bag) > 0").select("doc_id", length.alias("m"), "bag")
        .withColumn("class", F.xxhash64("m", "bag"))
        .withColumn("place", F.row_number().over(members)).where(F.col("place") <= k)
        .groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("members")))
    shared = docs.sparkSession.sparkContext.broadcast((ids, postings, weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, postings, weights = shared.value
        rows = max(1, CELLS // max(1, len(ids)))
        for whole in batches:
            for start in range(0, len(whole), rows):
                batch = whole.slice(start, rows)
                pairs, bag = _pairs(batch.column("bag"))
                tf, terms = pairs["tf"].astype(np.int64), pairs["term"]
                m = batch.column("m").to_numpy()[bag]
                values = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                scores = postings.scores(values, terms, bag, len(batch), len(ids))
                members = batch.column("members").to_pylist()
                heads = np.array([held[0] for held in members])
                least = np.partition(scores, -k, axis=0)[-k] if len(batch) > k else 0
                row, item = np.nonzero(scores >= np.maximum(least, 1))
                order = np.lexsort((heads[row], -scores[row, item], item))
                row, item = row[order], item[order]
                # No class after an item's first k can hold one of its k documents.
                place = np.arange(len(item)) - np.searchsorted(item, item)
                row, item = row[place < k], item[place < k]
                held = [members[r] for r in row]
                sizes = [len(h) for h in held]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.repeat(item, sizes))),
                     pa.array([i for h in held for i in h], pa.int64()),
                     pa.array(np.repeat(scores[row, item], sizes))], ["item_id", "doc_id", "score"])

    kind = block.schema["item_id"].dataType.simpleString()
    return classes.select("m", "bag", "members").mapInArrow(best, f"item_id {kind}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10,
                   item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best documents for each item, best first.

    A term t that df of the N documents hold weighs
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms, with L
    in all documents, has ``m = 25 + 75 * n * N div L`` and scores the sum of
    ``w * (10**9 * tf div (1000 * tf + 8 * m))`` over the item's terms, repeats
    included. Documents that score 0 are left out; equal scores rank by ascending id.

    Null and empty texts have no terms; rows of ``docs`` without an id take no
    part, and rows with equal ids rank each on their own. Of several texts under
    one item id the greatest counts. Other columns are not read. Items are taken
    in blocks of ``item_bytes`` of text, each of which reads all documents.
    """
    single = items.groupBy("item_id").agg(F.max("text").alias("text"))
    found = reduce(DataFrame.unionAll,
                   [_rank_block(docs, block, k) for block in item_blocks(single, item_bytes)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
