"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``ORDER`` bytes long. A byte
costs its share in the longest context that has seen it; each longer context
that has not charges an escape. The language that encodes a text in the fewest
bits wins. The statistics are frozen after training, so the cost of a byte
depends only on itself and the ``ORDER`` bytes before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 3  # context bytes; with its context, a byte fits a 32-bit number
KEPT_COSTS = 1 << 25  # costs of grams under all languages that a model keeps at hand
UNDETERMINED = "und"


def byte_grams(text: str) -> np.ndarray:
    """Each byte of the lower-cased text, with the ``ORDER`` bytes before it above it."""
    data = np.frombuffer(b" " * ORDER + text.lower().encode("utf-8", "replace"), np.uint8)
    grams = np.zeros(len(data) - ORDER, np.uint32)
    for i in range(ORDER + 1):
        grams = grams << np.uint32(8) | data[i:len(data) - ORDER + i]
    return grams


class ContextTree:
    """Frozen byte statistics of one language as sorted tables, one pair for each order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER, -1, -1):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            seen, at = np.unique(grams & mask, return_inverse=True)
            n = np.bincount(at, counts, len(seen))
            contexts, own = np.unique(seen >> np.uint32(8), return_inverse=True)
            total = np.bincount(own, n, len(contexts))
            kinds = np.bincount(own, minlength=len(contexts))
            self.levels.append((mask, seen, -np.log2(n / (total + kinds)[own]),
                                contexts, -np.log2(kinds / (total + kinds))))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Exact code length of each byte after its context."""
        cost, left = np.zeros(len(grams)), np.arange(len(grams))
        for mask, seen, bits, contexts, escapes in self.levels:
            wanted = grams[left] & mask
            known, at = _find(seen, wanted)
            cost[left[known]] += bits[at[known]]
            left, wanted = left[~known], wanted[~known]
            met, at = _find(contexts, wanted >> np.uint32(8))
            cost[left[met]] += escapes[at[met]]
        cost[left] += 8.0  # a byte that no context has seen
        return cost


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


class LanguageModel:
    """Context trees of all languages and the costs of the grams that they have seen most.

    The costs only save time: those of other grams are looked up in the trees.
    """

    def __init__(self, grams_by_language: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(grams_by_language)
        self.trees = [ContextTree(*grams_by_language[name]) for name in self.languages]
        grams = [np.zeros(0, np.uint32), *[g for g, _ in grams_by_language.values()]]
        times = [np.zeros(0), *[n for _, n in grams_by_language.values()]]
        self.known, at = np.unique(np.concatenate(grams), return_inverse=True)
        room = KEPT_COSTS // max(1, len(self.trees))
        if len(self.known) > room:
            seen = np.bincount(at, np.concatenate(times))
            self.known = self.known[np.sort(np.argpartition(-seen, room)[:room])]
        self.costs = self._bits(self.known)

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        return np.array([t.bits(grams) for t in self.trees], "f4").reshape(len(self.trees), len(grams)).T

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits of the whole text under each language."""
        grams, times = np.unique(byte_grams(text), return_counts=True)
        known, at = _find(self.known, grams)
        costs = self.costs[at]
        costs[~known] = self._bits(grams[~known])
        return times @ costs

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability against the other ones."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        odds = np.exp2(np.maximum(bits[best] - bits, -1000.0))
        return self.languages[best], float(1 / odds.sum())


def fit_languages(docs: DataFrame, texts_per_language: int = 500) -> LanguageModel:
    """Context trees of all languages from the texts of ``docs`` (``doc_id, text, lang``).

    Rows without text or language teach nothing. Of each language up to
    ``texts_per_language`` whole texts count, chosen by the hash of their ids.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))  # a row for each language
    # About twice the sample passes the hash; the exact number is cut from that.
    one_in = F.greatest(F.lit(1), F.floor(F.col("size") / (2 * texts_per_language)))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        rows.select("doc_id", "lang").join(F.broadcast(sizes), "lang")
        .where(F.pmod(F.hash("doc_id"), one_in) == 0)
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= texts_per_language).select("doc_id", "lang").distinct()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                grams, times = np.unique(byte_grams(text.as_py()), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(grams), pa.string()),
                     pa.array(grams, pa.int64()), pa.array(times, pa.int64())],
                    ["lang", "gram", "n"])

    # At most texts_per_language ids for each language.
    grams = (
        rows.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
        .select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    lang = grams["lang"].combine_chunks().dictionary_encode()
    code = lang.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(code, kind="stable")
    ends = np.cumsum(np.bincount(code, minlength=len(lang.dictionary)))[:-1]
    gram = np.split(grams["gram"].to_numpy()[order].astype(np.uint32), ends)
    n = np.split(grams["n"].to_numpy()[order], ends)
    return LanguageModel(dict(zip(lang.dictionary.to_pylist(), zip(gram, n, strict=True), strict=False)))


def predict_languages(docs: DataFrame, model: LanguageModel, *keep: Column) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``lang_pred, score`` of every row of ``docs``.

    A text that is null or has no letter gets ``und`` with score 0, as does any
    text when there was nothing to learn from. Repeated rows stay; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by what it learned from

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names[:-1], "lang_pred", "score"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), *keep,
                       docs["text"].alias("_read"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(predict, f"{schema}, lang_pred string, score double")
