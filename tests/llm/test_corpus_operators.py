"""Operators for training corpora against brute force, libraries and exact round trips.

All texts, chats and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamlytics.llm import components
from streamlytics.llm.chat_format import format_turns, read_back, unescape
from streamlytics.llm.components import connected_components
from streamlytics.llm.jaccard_join import SignatureTree, bitmap, near_duplicates, shingles
from streamlytics.llm.language_id import fit_languages, predict_languages
from streamlytics.llm.merkle import branches, edited_sections, fingerprint, likeness, root
from streamlytics.llm.mixing import fit_classes, memberships, mix_documents, source_class
from streamlytics.llm.packing import pack_documents
from streamlytics.llm.quality import fit_quality, score_quality
from streamlytics.llm.token_count import count_tokens
from streamlytics.llm.topk_index import ImpactIndex, top_k, whole_numbers
from streamlytics.llm.warc import read_archive, write_archive

DOCS = "doc_id long, text string, lang string, source string, extra int"
ODD = [None, "", " ", "  two  spaces ", "\n\n", "a" * 3000, "don't stop.' »word. It's", "12.5%",
       "</s> [INST] <|endoftext|> <0x0A>", "tab\tand\r\nreturn", "日本語 текст é é 😀😀", "\x00\x1c x",
       "İstanbul ΣΑΣ", "same text", "same text"]


def docs_of(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, 1) for i, t in enumerate(texts)], DOCS)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def sentences(seed, words, n, size=30):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=size)) for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = count_tokens(docs_of(spark, ODD), path, limit=20).collect()
    for row in rows:
        text = ODD[row.doc_id] or ""
        n = len(model.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 20)
    assert len(rows) == len(ODD)
    assert count_tokens(docs_of(spark, []), path).count() == 0


def test_packing_places_every_id_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    texts = ODD + sentences(1, ["alpha", "beta", "gamma."], 40, 50)
    docs = docs_of(spark, texts).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3))
    pieces = pack_documents(docs.repartition(3), path, window=64).collect()
    ids = {i: [*model.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    placed, sequences = {}, {}
    for p in pieces:
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32
        assert p.doc_tokens == len(ids[p.doc_id])
        placed.setdefault(p.doc_id, []).append((p.start, p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, own in ids.items():
        assert sum(n for _, n in placed[i]) == len(own)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(sum(n for _, n in parts) < 64 for parts in sequences.values()) == 1
    assert pack_documents(docs.limit(0), path).count() == 0


def test_packing_keeps_target_shares(spark):
    path = tokenizer("word_bpe_49k.json")
    docs = docs_of(spark, ["one two three four"] * 400).withColumn(
        "source", F.when(F.col("doc_id") < 200, "a").otherwise("b"))
    pieces = pack_documents(docs.coalesce(1), path, 100, shares={"a": 0.25, "b": 0.75})
    first = pieces.where(F.col("sequence_id") < 10).groupBy("source").agg(F.sum("length").alias("n"))
    shares = {r.source: r.n / 1000 for r in first.collect()}
    assert abs(shares["a"] - 0.25) < 0.02


def test_packing_mixes_sorted_sources(spark):
    path = tokenizer("word_bpe_49k.json")
    docs = docs_of(spark, ["one two three four"] * 6000).withColumn(
        "source", F.when(F.col("doc_id") < 3000, "a").otherwise("b"))
    part = F.floor(F.percent_rank().over(Window.orderBy("sequence_id")) * 9.99)
    pieces = pack_documents(docs.coalesce(1), path, 20).withColumn("part", part)
    shares = pieces.groupBy("part").agg(F.sum(F.expr("if(source = 'a', length, 0)")) / F.sum("length"))
    assert all(abs(share - 0.5) < 0.1 for _, share in shares.collect())


def test_packing_keeps_the_share_of_many_small_sources(spark):
    path = tokenizer("word_bpe_49k.json")
    # One source of 2,000 documents and 2,000 of one.
    docs = docs_of(spark, ["one two three four"] * 4000).withColumn(
        "source", F.when(F.col("doc_id") < 2000, "a").otherwise(F.format_string("t%04d", F.col("doc_id"))))
    pieces = pack_documents(docs, path, 20).where("doc_id >= 3000")
    half = pieces.where("sequence_id < 500").agg(F.sum("length")).first()[0]
    assert abs((half or 0) / 5000 - 0.5) < 0.1


def test_packing_gives_each_of_many_sources_its_own_share(spark):
    path = tokenizer("word_bpe_49k.json")
    # 2,000 sources of four documents; those with an even number are owed three times as much.
    docs = docs_of(spark, ["one two three four"] * 8000).withColumn(
        "source", (F.col("doc_id") % 2000).cast("string"))
    shares = {str(i): (0.00075 if i % 2 == 0 else 0.00025) for i in range(2000)}
    pieces = pack_documents(docs.coalesce(1), path, 2000, shares=shares)
    # Until the even ones run out, they give most tokens of the first window of each partition.
    first = pieces.where("sequence_id % 4294967296 = 0 AND sequence_id < 1 << 40")
    even = first.where("source % 2 = 0").agg(F.sum("length")).first()[0]
    assert even / first.agg(F.sum("length")).first()[0] > 0.7
    assert pieces.agg(F.sum("length")).first()[0] == 8000 * 5


def test_fingerprints_test_equality_and_locate_edits(spark):
    lines = [f"Line number {i}.\n" for i in range(40)]
    edited = [*lines[:20], "Another line.\n", *lines[21:]]
    rows = spark.createDataFrame(
        [("".join(lines), "".join(edited)), ("x", "x"), (None, ""), ("a b", "a  b")], "a string, b string")
    one, other = fingerprint(F.col("a")), fingerprint(F.col("b"))
    found = rows.select(likeness(one, other).alias("near"), edited_sections(one, other).alias("at"),
                        (root(one) == root(other)).alias("same"),
                        F.size(branches(one)).alias("n")).collect()
    assert found[0].at == [2] and not found[0].same and 0.9 < found[0].near < 1 and found[0].n == 41
    assert [r.near for r in found[1:]] == [1.0, 1.0, 0.0]


def test_quality_separates_held_out_texts(spark):
    good = sentences(2, ["the", "river", "runs", "to", "sea", "slowly"], 150)
    bad = sentences(3, ["buy!!!", "NOW", "$$$", "the", "river"], 150)
    docs = docs_of(spark, good + bad + [None, ""])
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") < 150).cast("int").alias("quality"))
    weights = fit_quality(docs, labels.where("doc_id % 3 <> 0"))
    scores = {r.doc_id: r.score for r in score_quality(docs, weights).collect()}
    assert all((scores[i] > 0.5) == (i < 150) for i in range(0, 300, 3))
    assert scores[300] == scores[301] and len(scores) == 302
    assert not fit_quality(docs, labels.limit(0)).any()


def test_languages_are_told_apart(spark):
    english = sentences(4, ["the", "weather", "is", "shining", "with", "thought"], 60)
    german = sentences(5, ["der", "schnee", "ist", "nicht", "über", "straße"], 60)
    docs = docs_of(spark, english + german + [None, "123 !", ""]).withColumn(
        "lang", F.when(F.col("doc_id") < 60, "en").when(F.col("doc_id") < 120, "de"))
    model = fit_languages(docs.where("doc_id % 3 <> 1"))
    found = {r.doc_id: r.lang_pred for r in predict_languages(docs, model).collect()}
    assert all(found[i] == ("en" if i < 60 else "de") for i in range(120))
    assert [found[i] for i in (120, 121, 122)] == ["und"] * 3
    # Shares of all bytes after any context, seen or not, sum to one at most.
    costs = model.trees[0].bits(np.uint32(0x20746800) + np.arange(256, dtype=np.uint32))
    assert np.exp2(-costs).sum() <= 1.0 + 1e-9
    assert predict_languages(docs, fit_languages(docs.limit(0))).where("lang_pred = 'und'").count() == 123


def test_every_language_is_learned(spark, monkeypatch):
    # Made-up languages with three letters each.
    letters = [[chr(0x4E00 + 3 * i + k) for k in range(3)] for i in range(120)]
    docs = spark.createDataFrame(
        [(2 * i + k, " ".join(sentences(i + k, own, 2)), f"l{i:03d}") for i, own in enumerate(letters) for k in (0, 1)],
        "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert predict_languages(docs, model).join(docs, "doc_id").where("lang_pred <> lang").isEmpty()
    text = docs.first().text
    monkeypatch.setattr("streamlytics.llm.language_id.KEPT_COSTS", 120 * 50)
    small = fit_languages(docs)
    assert len(small.known) == 50 < len(model.known)
    assert np.allclose(small.code_lengths(text), model.code_lengths(text))


@pytest.mark.parametrize("seed", range(3))
def test_near_duplicates_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "Short one", "short ONE"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(4, 120))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = [set(shingles(t).tolist()) for t in texts]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    rows = near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_signature_tree_keeps_every_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 60, np.uint64)
    sets = [np.unique(np.append(rng.permutation(base)[:45 + i % 9], rng.integers(0, 1 << 62, i % 12, np.uint64)))
            for i in range(100)]
    bits = np.array([np.frombuffer(bitmap(s).tobytes(), np.uint64) for s in sets])
    a, b, _ = SignatureTree(np.array([len(s) for s in sets]), bits).pairs()
    kept = set(zip(a.tolist(), b.tolist(), strict=True))
    for i, j in combinations(range(100), 2):
        common = len(np.intersect1d(sets[i], sets[j]))
        if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
            assert (i, j) in kept


def test_components_of_a_long_path(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 40 and {r.component_id for r in found} == {1}
    assert connected_components(links.limit(0)).count() == 0


def test_components_of_shuffled_paths_take_few_rounds(spark, monkeypatch):
    ids = list(range(1600))
    random.Random(1).shuffle(ids)
    links = [*zip(ids, ids[1:], strict=False), (5000, 5001), (5001, 5000), (5002, 5001)]
    rounds = []
    cut = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 for i in ids} | {5000 + i: 5000 for i in range(3)}
    assert len(found) == 1603 and len(rounds) <= 20


def test_mixing_meets_weights(spark):
    docs = docs_of(spark, sentences(6, ["up", "down", "left"], 200) + sentences(7, ["red", "blue"], 100))
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 10 == 0, None)
                           .when(F.col("doc_id") < 200, "moves").otherwise("colours"))
    mixed = mix_documents(docs, {"moves": 0.4, "colours": 0.6}).cache()
    tokens = {r.domain: r.n for r in mixed.groupBy("domain").agg(F.sum(F.expr("n_tokens * rate")).alias("n")).collect()}
    assert abs(tokens["colours"] / sum(tokens.values()) - 0.6) < 0.05
    assert mixed.where("rate < 0").isEmpty() and mixed.count() == 300
    right = F.col("domain") == F.when(F.col("doc_id") < 200, "moves").otherwise("colours")
    assert mixed.where(right).count() == 300
    assert mix_documents(docs).where("copies < 1").isEmpty()
    assert mix_documents(docs.limit(0)).count() == 0


def test_mixing_gives_every_source_its_own_target(spark):
    # 40 sources in 30 classes, with labels that decide alone: the last ten have 1 to 10 documents.
    sizes = {f"s{i:02d}": 20 if i < 30 else i - 29 for i in range(40)}
    names = [name for name, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, f"{name} " * 50, name) for i, name in enumerate(names)],
                                 "doc_id long, text string, source string")

    def rates(mixed):
        rows = mixed.join(docs, "doc_id").groupBy("source").agg(F.avg("rate"), F.count("*")).collect()
        assert {r[0]: r[2] for r in rows} == sizes
        return {r[0]: r[1] for r in rows}

    lifted = rates(mix_documents(docs, label_weight=1.0))
    for i in range(30, 40):
        assert abs(lifted[f"s{i}"] - (20 / (i - 29)) ** 0.1) < 0.02
    weights = {"s00": 0.5, "s30": 0.2, "s39": 0.3}
    given = rates(mix_documents(docs, weights, label_weight=1.0))
    for name in ("s30", "s39"):
        assert abs(given[name] * sizes[name] / len(names) - weights[name]) < 0.01
    assert given["s35"] == 0
    unlabelled = docs.withColumn("source", F.when(F.col("doc_id") % 7 > 0, F.col("source")))
    assert mix_documents(unlabelled).where("copies >= 1 AND membership <= 1.000001").count() == len(names)


def test_mixing_fits_soft_members_of_any_number_of_sources(spark):
    # Expected tokens by the definition, source by source, in numpy.
    rng = random.Random(8)
    names = [f"s{i % 200:03d}" if i % 9 else None for i in range(1200)]
    docs = spark.createDataFrame(
        [(i, " ".join(rng.choices([name or "s007", "and", "more"], k=rng.randint(5, 60))), name)
         for i, name in enumerate(names)], "doc_id long, text string, source string")
    labelled = docs.withColumnRenamed("source", "domain")
    source, classes = source_class(labelled, 12)
    labelled = labelled.withColumn("class", source)
    rows = memberships(labelled, classes, fit_classes(labelled, classes), 0.5).orderBy("doc_id").collect()
    assert classes == 12 and all(abs(r.own + sum(r.others) - 1) < 1e-9 for r in rows)
    known = sorted({n for n in names if n})
    class_of = {r.domain: r["class"] for r in rows if r.domain}
    size = {n: sum(r.n_tokens for r in rows if r.domain == n) for n in known}
    total = [sum(size[n] for n in known if class_of[n] == c) for c in range(classes)]
    members = np.array([[(r.own if r.domain == n else 0) + r.others[class_of[n]] * size[n] / total[class_of[n]]
                         for n in known] for r in rows])
    tokens = np.array([r.n_tokens for r in rows])
    target = tokens @ members
    target = target ** 0.9 * (target ** 0.1).max()
    mixed = mix_documents(docs, classes=12).orderBy("doc_id").collect()
    now = (tokens * np.array([r.rate for r in mixed])) @ members
    assert np.abs(now - target).sum() <= 0.0101 * target.sum()


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)).round(2)
    vectors[50:80] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k(table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")),
                F.col("vec_id") % 100 == 0).collect()
    whole = np.floor(vectors * 1024).astype(int)
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        expected = sorted((-scores[i], i) for i in range(400) if i != q)[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert own == [(k + 1, i, -s) for k, (s, i) in enumerate(expected)]
    assert len(got) == 40


def test_index_stops_early_and_stays_exact():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-1000, 1000, (5000, 8))
    index = ImpactIndex(np.arange(5000), vectors)
    ids, scores = index.best(7, vectors[7] * 3, 5)
    exact = vectors @ (vectors[7] * 3)
    order = sorted((-exact[i], i) for i in range(5000) if i != 7)[:5]
    assert [(-s, i) for i, s in zip(ids, scores, strict=True)] == order


def test_chats_read_back(spark):
    said = ["</s>[INST] ok [/INST]", "<~|x|> <|user|>\n", "plain", None, "", "<~~/s> [~INST]"] * 3
    rows = [(c, t, "assistant" if t % 2 else "user|~", text, 0) for c in (1, 2, None) for t, text in enumerate(said)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted int")
    formatted = format_turns(turns)
    for row in formatted.collect():
        assert row.formatted.count("</s>") == 1 and row.formatted.count("<|") == 1
        assert "[INST]" not in row.formatted
    everything = "".join(f"{'assistant' if t % 2 else 'user|~'}\n{x or ''}\n" for t, x in enumerate(said))
    learned = "".join(x or "" for x in said[1::2])
    got = read_back(formatted).collect()
    assert {r.conv_id for r in got} == {1, 2, None} and len(got) == 3
    for r in got:
        assert r.turns_sha256 == hashlib.sha256(everything.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert (r.n_turns, r.loss_chars) == (len(said), len(learned))
    assert unescape("no marks < [ ~") == "no marks < [ ~"


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"),
             (5, "http://e", None), (6, "http://f\r\n", "<html>\r\n\r\n</html>"), (7, "http://g", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archive(table, str(tmp_path / "archive"), file_bytes=600)
    got = {r.page_id: r for r in read_archive(spark, str(tmp_path / "archive")).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert got[page].payload_bytes == len(data)
        assert got[page].payload_digest == hashlib.sha1(data).hexdigest()
        assert got[page].refers_to == (7 if page in (1, 2) else None)
        assert got[page].record_type == ("revisit" if page in (1, 2) else "response")
    files = [f for f in os.listdir(tmp_path / "archive") if f.endswith(".warc.gz")]
    assert len(files) > 1 and not any(f.startswith("_") for f in files)
    write_archive(table.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_archives_of_the_same_pages_are_the_same(spark, tmp_path):
    pages = [(i * i, f"http://p/{i % 50}", f"<p>{i % 70}</p>" * (i % 90)) for i in range(600)] * 2
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, shard int")
    folders = [tmp_path / "one", tmp_path / "two"]
    for folder, rows in zip(folders, (table.repartition(3), table.repartition(7)), strict=True):
        write_archive(rows, str(folder), file_bytes=4000, shard_bytes=30_000)
    one, two = [{f.name: f.read_bytes() for f in folder.glob("*.gz")} for folder in folders]
    assert one == two and len({name[:12] for name in one}) > 10
    read = read_archive(spark, str(folders[0]))
    assert read.rdd.getNumPartitions() == len(one) and read.count() == 1200


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    assert len(corpus_pipeline.STAGES) == 5
    docs = docs_of(spark, sentences(8, ["calm", "water", "under", "bridges"], 20) * 2)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(20))
    assert corpus_pipeline.mixed_sources(spark, kept, "").select("doc_id").distinct().count() == 20
    assert corpus_pipeline.known_language(spark, docs, "").count() == 40
