"""Document rates that bring the sources of a corpus to target weights.

A document belongs to several sources in part. A naive Bayes classifier, trained
on a labelled table, gives the posterior of each class of sources from the words
of the text. The largest sources have a class each; every class also takes its
share of all further ones, by the hash of their names. Within a class the label
decides, or, for a document without one, each source's share of the class. So
every source has soft members, a target and a pull of its own, however many
there are.

Projected-gradient least squares fits a rate for each document so that the
expected tokens of each source meet its target. The gradient lives in one number
for each source, its pull: a document's rate follows from the pulls and its
memberships, so a step is one aggregation over all documents and an update of
the table of sources.

Everything here is DataFrame operations.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.session import cut_lineage, run_folder

WORD_BUCKETS = 1024
NO_SOURCE = "(none)"  # likeliest source where no document has a label
BROADCAST_SOURCES = 200_000  # rows; a larger table of sources is joined by a shuffle


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def word_buckets(text: Column) -> Column:
    """Hash buckets of the distinct words of a text."""
    return F.array_distinct(F.transform(
        words(text), lambda w: F.pmod(F.hash(w), F.lit(WORD_BUCKETS))))


def source_class(docs: DataFrame, classes: int) -> tuple[Column, int]:
    """Class (from 0) of the column ``domain``, NULL without one, and how many there are."""
    sizes = docs.where("domain IS NOT NULL").groupBy("domain").count()
    largest = [r["domain"] for r in sizes.orderBy(F.desc("count"), "domain").limit(classes).collect()]
    if not largest:
        return F.lit(None).cast("int"), 1
    place = F.array_position(F.lit(largest), F.col("domain"))
    shared = F.pmod(F.hash("domain"), F.lit(len(largest)))
    of_known = F.when(place > 0, place - 1).otherwise(shared).cast("int")
    return F.when(F.col("domain").isNotNull(), of_known), len(largest)


def fit_classes(labelled: DataFrame, classes: int, most_texts: int = 20_000) -> Column:
    """Evidence of each word bucket for each class, as a constant array of arrays.

    ``labelled`` has ``doc_id``, ``text`` and ``class``. Of more than
    ``most_texts`` labelled texts about that many are used, by the hash of
    their ids. Evidence is the log share of a class's texts that have a word
    of the bucket, against the share among all texts.
    """
    known = labelled.where("class IS NOT NULL")
    one_in = max(1, known.count() // most_texts)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select(
        "class", F.explode(F.concat(F.array(F.lit(-1)), word_buckets(F.col("text")))).alias("bucket"))
    # At most WORD_BUCKETS rows for each class; bucket -1 counts the texts.
    counts = {(r["class"], r["bucket"]): r["count"]
              for r in sample.groupBy("class", "bucket").count().collect()}
    texts = [counts.get((c, -1), 0) for c in range(classes)]
    table = []
    for bucket in range(WORD_BUCKETS):
        seen = [counts.get((c, bucket), 0) for c in range(classes)]
        usual = (sum(seen) + 1) / (sum(texts) + 2)
        table.append([(seen[c] + 20 * usual) / (texts[c] + 20) / usual for c in range(classes)])
    return F.from_json(F.lit(json.dumps([[round(log(x), 4) for x in row] for row in table])),
                       "array<array<double>>")


def memberships(docs: DataFrame, classes: int, evidence: Column, label_weight: float) -> DataFrame:
    """``doc_id, domain, class, n_tokens, own, others`` of every row of ``docs`` (``doc_id, text, domain, class``).

    ``own`` is the document's membership in its labelled source: ``label_weight``
    and what its words say for the class of that source. ``others`` holds the
    memberships in the classes of all other sources; both add up to 1.
    """
    zeros = F.lit([0.0] * classes)
    total = F.aggregate(F.col("buckets"), zeros, lambda acc, b: F.zip_with(
        acc, evidence[b], lambda x, y: x + y))
    # Words of one text depend on each other: their evidence counts by its square root in length.
    odds = F.transform(total, lambda x: F.exp(x / F.sqrt(F.size("buckets") + 1.0)))
    sum_of = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    left = F.when(F.col("class").isNull(), 1.0).otherwise(1.0 - label_weight) / F.col("odds_sum")
    others = F.transform("odds", lambda x, i: F.when(i.eqNullSafe(F.col("class")), 0.0).otherwise(x * left))
    own = F.when(F.col("class").isNull(), 0.0).otherwise(
        label_weight + F.get("odds", F.col("class")) * left)
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "domain", "class",
                    F.size(words(F.col("text"))).alias("n_tokens"),
                    word_buckets(F.col("text")).alias("buckets"))
        .withColumn("odds", odds).withColumn("odds_sum", sum_of)
        .select("doc_id", "domain", "class", "n_tokens", own.alias("own"), others.alias("others"))
    )


def of_classes(sources: DataFrame, value: Column, classes: int, empty: object) -> list:
    """An aggregate over the sources of each class, as a list by class."""
    found = {r[0]: r[1] for r in sources.groupBy("class").agg(value).collect()}
    return [found.get(c, empty) for c in range(classes)]


def by_source(sources: DataFrame, n_sources: int) -> DataFrame:
    """``sources`` for a join with documents: sent to all executors while it is small."""
    return F.broadcast(sources) if n_sources <= BROADCAST_SOURCES else sources


def with_rates(members: DataFrame, sources: DataFrame, n_sources: int, classes: int, least: float) -> DataFrame:
    """``members`` with a ``rate``: 1, moved by the pulls of their sources, projected to ``least`` or more."""
    # The sources of a class share what it gets from documents of others, and so their pulls on these.
    mean = of_classes(sources, F.sum(F.col("share") * F.col("pull")), classes, 0.0)
    pulled = by_source(sources.select("domain", "pull"), n_sources)
    start = 1.0 + F.col("own") * F.coalesce("pull", F.lit(0.0))
    moved = F.zip_with("others", F.lit(mean), lambda share, pull: share * pull)
    rate = F.greatest(F.lit(least), F.aggregate(moved, start, lambda acc, x: acc + x))
    return members.join(pulled, "domain", "left").withColumn("rate", rate).drop("pull")


def expected_tokens(members: DataFrame, sources: DataFrame, n_sources: int, classes: int,
                    least: float) -> DataFrame:
    """``sources`` with ``now``, the tokens that each can expect under its present pull."""
    weight = F.col("n_tokens") * F.col("rate")
    sums = cut_lineage(with_rates(members, sources, n_sources, classes, least).groupBy("domain").agg(
        F.sum(weight * F.col("own")).alias("named"),
        *[F.sum(weight * F.col("others")[c]).alias(f"class_{c}") for c in range(classes)]))
    others = [x or 0.0 for x in sums.agg(*[F.sum(f"class_{c}") for c in range(classes)]).first()]
    now = F.col("named") + F.col("share") * F.get(F.lit(others), F.col("class"))
    return sources.join(sums.select("domain", "named"), "domain").withColumn("now", now).drop("named")


def written(sources: DataFrame) -> DataFrame:
    """``sources`` read back from a table of their own. A step builds on the one before, and
    what Spark infers about columns would otherwise grow with each."""
    path = run_folder(sources.sparkSession, "sources")
    sources.write.parquet(path)
    return sources.sparkSession.read.schema(sources.schema).parquet(path)


def fit_pulls(members: DataFrame, sources: DataFrame, n_sources: int, classes: int, least: float,
              steps: int = 25, close: float = 0.01) -> DataFrame:
    """``sources`` with the ``pull`` of each for which expected tokens are nearest to ``target``.

    Stops when the gaps of all sources add up to ``close`` of all tokens or
    less, when a step gains little, or after ``steps`` steps.
    """
    error = float("inf")
    for _ in range(steps):
        now = written(expected_tokens(members, sources, n_sources, classes, least)
                      .withColumn("gap", F.col("target") - F.col("now")))
        last = error
        missed, error, total = now.agg(
            F.sum(F.abs("gap")), F.sum(F.col("gap") * F.col("gap")), F.sum("target")).first()
        if missed is None or missed <= close * total or error > 0.98 * last:
            break
        # A source's tokens move with its own pull by about its tokens at rate 1.
        step = F.when(F.col("tokens") > 0, F.col("gap") / F.col("tokens")).otherwise(0.0)
        sources = now.withColumn("pull", F.col("pull") + step).drop("gap", "now")
    return sources


def mix_documents(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.9,
                  label_weight: float = 0.5, classes: int = 30) -> DataFrame:
    """``doc_id, n_tokens, domain, membership, rate, copies`` of every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``, the domain label; a null
    source is predicted. ``weights`` are the target shares of the sources. By
    default each source's share of the tokens is raised to the power
    ``smoothing``, which lifts small sources, and the corpus grows so far that
    no source shrinks: every document then has a rate of 1 or more. With
    ``weights`` the corpus keeps its size and rates may fall to 0.

    ``label_weight`` of a document's membership comes from its label, the rest
    from its words; with 1 labels decide alone. ``classes`` is how many classes
    the words are told apart by; it limits no source.

    ``copies`` is the rate rounded up or down by the hash of the id, so that
    copies meet the rates on average. ``domain`` is the likeliest source and
    ``membership`` the share in it. Null texts have no tokens and one class as
    likely as another; repeated rows count as often as they come.
    """
    labelled = docs.select("doc_id", "text", F.col("source").cast("string").alias("domain"))
    source, classes = source_class(labelled, classes)
    labelled = labelled.withColumn("class", source)
    members = cut_lineage(memberships(labelled, classes, fit_classes(labelled, classes), label_weight))
    sources = cut_lineage(members.where("domain IS NOT NULL").groupBy("domain", "class").agg(
        F.sum("n_tokens").alias("size")))
    n_sources = sources.count()
    in_class = F.get(F.lit([float(x) for x in of_classes(sources, F.sum("size"), classes, 0)]), F.col("class"))
    sources = sources.select("domain", "class", F.lit(0.0).alias("pull"),
                             F.when(in_class > 0, F.col("size") / in_class).otherwise(0.0).alias("share"))
    least = 0.0 if weights else 1.0
    sources = written(expected_tokens(members, sources, n_sources, classes, least)
                      .withColumnRenamed("now", "tokens"))
    if weights is None:
        wanted = sources.withColumn("wanted", F.pow("tokens", F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()], "domain string, wanted double")
        wanted = sources.join(given, "domain", "left").fillna(0.0, ["wanted"])
    growth, tokens, total = wanted.agg(
        F.max(F.when(F.col("wanted") > 0, F.col("tokens") / F.col("wanted"))), F.sum("tokens"), F.sum("wanted")).first()
    scale = (growth or 0.0) if weights is None else (tokens or 0.0) / (total or 1.0)
    sources = fit_pulls(members, wanted.withColumn("target", scale * F.col("wanted")), n_sources, classes, least)

    leading = of_classes(sources, F.max(F.struct("share", "domain")), classes, (0.0, NO_SOURCE))
    others = F.zip_with("others", F.lit([float(share) for share, _ in leading]), lambda x, share: x * share)
    best = F.array_max("others")
    likeliest = F.get(F.lit([name for _, name in leading]), (F.array_position("others", best) - 1).cast("int"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return with_rates(members, sources, n_sources, classes, least).withColumn("others", others).select(
        "doc_id", "n_tokens", F.when(F.col("own") >= best, F.col("domain")).otherwise(likeliest).alias("domain"),
        F.greatest("own", best).alias("membership"), "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"))
