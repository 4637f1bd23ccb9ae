"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.session import cut_lineage


def _star_round(edges: DataFrame) -> DataFrame:
    """Links ``a > b`` after every id has passed the smallest id around it on.

    First to its larger neighbours, then to its smaller ones. Both keep the
    components, and long paths fold up from all places at once.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    larger = both.where("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), "least")
    return smaller.unionAll(least).distinct().toDF("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` of every id that ``links`` (``a, b``) join to another: the
    smallest id reachable.

    Rounds of :func:`_star_round`, each checkpointed, go on until every id is linked with
    the smallest of its component alone. In practice their number grows with the logarithm of the
    longest path, in whatever order its ids come.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, last = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))], None
    while (now := edges.agg(*state).first()) != last and now[0]:
        edges, last = cut_lineage(_star_round(edges)), now
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionAll(roots).toDF("doc_id", "component_id")
