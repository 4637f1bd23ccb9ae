"""Text-quality classifier: logistic regression on hashed word n-grams.

The weights are learned by follow-the-regularised-leader updates, one labelled
text at a time, and a score is a sparse dot product of a text's n-grams with
them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.features import text_features

BUCKETS = 1 << 18
ROWS_PER_LEARNER = 5_000


class FollowTheLeader:
    """Per-coordinate follow-the-regularised-leader state of a logistic regression."""

    def __init__(self, buckets: int, rate: float = 3.0, l1: float = 0.01, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(buckets + 1), np.zeros(buckets + 1)  # the last: intercept

    def weights(self, slots: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1.0 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: float) -> None:
        slots, values = np.append(slots, len(self.z) - 1), np.append(values, 1.0)
        w = self.weights(slots)
        gradient = (sigmoid(float(w @ values)) - label) * values
        n = self.n[slots]
        grown = n + gradient * gradient
        self.z[slots] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * w
        self.n[slots] = grown


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-60.0, min(60.0, x))))


def fit_quality(
    docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, passes: int = 4
) -> np.ndarray:
    """Weights learned from the texts of ``docs`` that ``labels`` marks.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null: no label). Of more
    than ``most_labels`` marked documents a sample of that many is used, chosen
    by the hash of their ids. Each ``ROWS_PER_LEARNER`` of them train one
    learner, and the learners' weights are averaged. Without any label all
    weights are zero, and every text scores 0.5.
    """
    marked = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("quality").cast("double")).alias("label")))
    # About twice the sample passes the hash; the exact number is cut from that.
    one_in = max(1, marked.count() // (2 * most_labels))
    sample = (marked.where(F.pmod(F.hash("doc_id"), F.lit(one_in)) == 0)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels).collect())
    if not sample:
        return np.zeros(BUCKETS + 1, "f4")
    learners = -(-len(sample) // ROWS_PER_LEARNER)
    chosen = docs.sparkSession.createDataFrame(
        [(*row, i % learners) for i, row in enumerate(sample)],
        "doc_id long, label double, learner int")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_features(t.as_py(), BUCKETS) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), batch.column("learner"),
                 pa.array([s.tobytes() for s, _ in texts], pa.binary()),
                 pa.array([v.astype("f4").tobytes() for _, v in texts], pa.binary())],
                ["doc_id", "label", "learner", "slots", "vals"])

    def learn(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["doc_id"], r["slots"]))
        leader, order = FollowTheLeader(BUCKETS), np.random.default_rng(0)
        examples = [(np.frombuffer(r["slots"], "u4"), np.frombuffer(r["vals"], "f4"), r["label"])
                    for r in rows]
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                slots, values, label = examples[i]
                leader.learn(slots, values, label)
        w = leader.weights(slice(None)).astype("f4")
        return pa.table({"w": pa.array([w.tobytes()], pa.binary())})

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    learned = (
        texts.join(F.broadcast(chosen), "doc_id")  # at most most_labels rows
        .mapInArrow(features, "doc_id long, label double, learner int, slots binary, vals binary")
        .groupBy("learner").applyInArrow(learn, "w binary").collect()
    )
    return np.mean([np.zeros(BUCKETS + 1, "f4")] * (not learned)
                   + [np.frombuffer(row["w"], "f4") for row in learned], axis=0)


def score_quality(docs: DataFrame, weights: np.ndarray, *keep: Column) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``, after the columns ``keep``.

    ``score`` in 0 to 1 is higher where good quality is likelier. Only the
    whole text counts; null and empty texts score by the intercept alone.
    Repeated rows stay; columns other than ``doc_id`` and ``text`` are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights.astype("f4"))  # 1 MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        for batch in batches:
            scores = []
            for text in batch.column(batch.num_columns - 1):
                slots, values = text_features(text.as_py(), BUCKETS)
                scores.append(sigmoid(float(w[slots] @ values + w[-1])))
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(scores, pa.float64())], [*batch.schema.names[:-1], "score"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), *keep,
                       docs["text"].alias("_read"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(score, f"{schema}, score double")
