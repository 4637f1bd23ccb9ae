"""Near-duplicate components of documents under the Jaccard similarity of their shingles.

Two documents link when their sets of word shingles share at least
``THRESHOLD`` of their union. The join goes in four steps:

1. Documents with equal sets become one node, the smallest id.
2. Each node joins ``BANDS`` blocks, keyed by ``ROWS`` minimum hashes of its
   set. Two sets at the threshold meet in no block with a chance of
   (1 - 0.75**3)**32 = 2e-8, and more similar ones hardly ever.
3. In each block a signature tree holds the OR of its members' token bitmaps
   and the range of their set sizes. A traversal of the tree against itself
   drops all pairs of branches whose largest possible overlap is too small.
4. The pairs left over are compared exactly, shingle by shingle.

Links then make components. A block of any size is dealt out in parts, each
pair of parts to a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.components import connected_components
from streamlytics.session import cut_lineage

SHINGLE, THRESHOLD = 5, (75, 100)
BANDS, ROWS = 32, 3
PART = 4096  # members of a block that meet in one task
FAN = 8  # children of a tree node
SKETCHES = ("doc_id long, n_shingles long, set_key binary, bands array<long>, "
            "bits binary, half_bits binary")
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HASHES = np.random.default_rng(7).integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * _MIX
    return x ^ x >> np.uint64(32)


class WordHashes(dict):
    """64-bit hash of each word seen so far."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(word) < 40:
            if len(self) >= 300_000:
                self.clear()
            self[word] = value
        return value


WORDS = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a whole text."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # ASCII letters and spaces only
    hashes = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return hashes
    count = len(words) - size + 1
    joined = np.full(count, size, np.uint64)
    for i in range(size):
        joined = _mix(joined ^ hashes[i:i + count]) * np.uint64(2 * i + 3)
    return np.unique(joined)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Block keys of a set, each from ``ROWS`` minimum hashes."""
    least = np.full(len(_HASHES), np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096]
        least = np.minimum(least, (part * _HASHES[:, None]).min(axis=1))
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = _mix(keys ^ row)
    return keys.view(np.int64)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """One bit for each shingle, in the next power of two of four bits for each."""
    width = max(256, 1 << (4 * len(hashes) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    num, den = THRESHOLD
    for batch in batches:
        rows: list[tuple] = []
        for text in batch.column(1):
            own = shingles(text.as_py())
            key = blake2b(own.tobytes(), digest_size=16).digest()
            if not len(own):
                rows.append((0, key, None, None, None))
                continue
            bits, half = bitmap(own), None
            # The smallest set that can link may have a bitmap of half the width.
            smallest = -(-len(own) * num // den)
            if len(bits) > 32 and smallest <= len(bits):
                half = np.bitwise_or(*bits.reshape(2, -1)).tobytes()
            rows.append((len(own), key, band_keys(own), bits.tobytes(), half))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            [part.split()[0] for part in SKETCHES.split(", ")])


class SignatureTree:
    """OR-combined bitmaps and size ranges over the members of one block, by size."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.levels = []
        # Shingles beyond the first on each bit: an overlap may have them on top of common bits.
        spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        low = high = sizes
        while True:
            self.levels.append((bits, low, high, spare))
            if len(bits) <= FAN:
                break
            cuts = np.arange(0, len(bits), FAN)
            bits = np.bitwise_or.reduceat(bits, cuts, axis=0)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            spare = np.maximum.reduceat(spare, cuts)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Members that may link, with the largest possible share of their overlap."""
        a, b = np.triu_indices(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            bits, low, high, spare = self.levels[depth]
            share = np.concatenate([
                self._possible(depth, a[i:i + 65536], b[i:i + 65536])
                for i in range(0, len(a), 65536)] or [np.zeros(0)])
            a, b, share = a[share > 0], b[share > 0], share[share > 0]
            if depth:
                below = len(self.levels[depth - 1][0])
                steps = np.arange(FAN)
                a = (a[:, None, None] * FAN + steps[:, None] + 0 * steps).reshape(-1)
                b = (b[:, None, None] * FAN + steps + 0 * steps[:, None]).reshape(-1)
                inside = (a <= b) & (b < below)
                a, b = a[inside], b[inside]
        apart = a < b
        return a[apart], b[apart], share[apart]

    def _possible(self, depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Largest overlap as a share of both sizes together; 0 where no link is possible."""
        bits, low, high, spare = self.levels[depth]
        num, den = THRESHOLD
        near = (high[a] * den >= low[b] * num) & (high[b] * den >= low[a] * num)
        share = np.zeros(len(a))
        a, b = a[near], b[near]
        common = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        most = np.minimum(common + np.minimum(spare[a], spare[b]), np.minimum(high[a], high[b]))
        both = low[a] + low[b]
        share[near] = np.where(most * (num + den) >= both * num, most / both, 0.0)
        return share


def _forest(a: np.ndarray, b: np.ndarray, share: np.ndarray, members: int) -> np.ndarray:
    """Numbers of the pairs that connect all that any pairs connect, likeliest links first."""
    parent = list(range(members))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for i in np.argsort(-share, kind="stable").tolist():
        x, y = top(int(a[i])), top(int(b[i]))
        if x != y:
            parent[x] = y
            kept.append(i)
    return np.array(kept, np.int64)


def _block_pairs(members: list[tuple], all_pairs: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """Possible links of one block part and whether these are all of them."""
    members.sort(key=lambda m: m[1])
    ids, sizes, side, half, known = (np.array(c) for c in list(zip(*members, strict=True))[:5])
    bits = np.frombuffer(b"".join(m[5] for m in members), np.uint64).reshape(len(members), -1)
    a, b, share = SignatureTree(sizes, bits).pairs()
    wanted = (ids[a] != ids[b]) & ~(half[a] & half[b]) & (known[a] != known[b])
    if side.min() != side.max():  # two parts of a block: each part alone is another task's
        wanted &= side[a] != side[b]
    a, b, share = a[wanted], b[wanted], share[wanted]
    whole = all_pairs or len(a) <= 8 * len(members)
    if not whole:
        kept = _forest(a, b, share, len(members))
        a, b = a[kept], b[kept]
    return ids[a], ids[b], whole


def _candidates(all_pairs: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        found: list[tuple] = []
        for part, members in groupby(rows(), key=lambda r: r[:3]):
            one, other, whole = _block_pairs([m[3:] for m in members], all_pairs)
            found.append((np.minimum(one, other), np.maximum(one, other),
                          np.full(len(one), None if whole else part[0], object)))
            if len(found) >= 5000:
                yield _pair_batch(found)
                found = []
        yield _pair_batch(found)

    return search


def _pair_batch(found: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[]] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in columns], ["a", "b", "open_block"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    num, den = THRESHOLD
    for batch in batches:
        links = []
        for one, other in zip(batch.column(2), batch.column(3), strict=True):
            x, y = np.frombuffer(one.as_buffer(), "u8"), np.frombuffer(other.as_buffer(), "u8")
            common = len(np.intersect1d(x, y, assume_unique=True))
            links.append(common * den >= num * (len(x) + len(y) - common))
        yield batch.select([0, 1]).filter(pa.array(links, pa.bool_()))


def _true_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets reach the threshold."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingles(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary())],
                                             ["id", "own"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    own = texts.join(ids, "doc_id", "left_semi").mapInArrow(sets, "id long, own binary")
    both = (pairs.join(own.select(F.col("id").alias("a"), F.col("own").alias("one")), "a")
            .join(own.select(F.col("id").alias("b"), F.col("own").alias("other")), "b"))
    return both.select("a", "b", "one", "other").mapInArrow(_compare, "a long, b long")


def _block_members(nodes: DataFrame) -> DataFrame:
    """Nodes in the blocks that two or more share, large blocks dealt out in pairs of parts."""
    views = F.array(F.struct(F.octet_length("bits").alias("width"), F.lit(False).alias("half")),
                    F.struct(F.octet_length("half_bits").alias("width"), F.lit(True).alias("half")))
    entries = (
        nodes.select("doc_id", F.explode("bands").alias("band"), views.alias("views"))
        .select("doc_id", "band", F.explode("views").alias("view")).where("view.width IS NOT NULL")
        .select("doc_id", F.xxhash64("band", "view.width").alias("block"), "view.half"))
    shared = entries.groupBy("block").agg(F.count("*").alias("n"), F.min("half").alias("guests"))
    shared = shared.where("n > 1 AND NOT guests").select(
        "block", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    side = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return (
        entries.join(shared, "block").withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("block", F.least("side", "other").alias("low"),
                F.greatest("side", "other").alias("high"), "doc_id", "side", "half"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id, text``).

    Words are runs without ASCII white space, with A-Z in lower case; a text
    of fewer than five words has one shingle. ``component_id`` is the smallest
    id that links reach, itself included. Null and empty texts have no shingles
    and link with nothing, as do rows with a null id. Rows that share an id are
    compared each with its own text; other columns are ignored.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    sketches = cut_lineage(texts.mapInArrow(_sketch, SKETCHES))
    with_set = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = with_set.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = with_set.join(sets.select(F.col("node").alias("doc_id"), "set_key"),
                          ["doc_id", "set_key"], "left_semi")
    members = cut_lineage(_block_members(nodes))

    def possible_links(members: DataFrame, all_pairs: bool) -> DataFrame:
        bits = F.when(F.col("half"), F.col("half_bits")).otherwise(F.col("bits"))
        rows = (
            members.join(nodes.select("doc_id", "n_shingles", "bits", "half_bits"), "doc_id")
            .select("block", "low", "high", "doc_id", "n_shingles", "side", "half", "known",
                    bits.alias("bits"))
            .repartition("block", "low", "high").sortWithinPartitions("block", "low", "high"))
        return rows.mapInArrow(_candidates(all_pairs), "a long, b long, open_block long")

    found = cut_lineage(possible_links(members.withColumn("known", F.col("doc_id")), False))
    links = cut_lineage(_true_links(found.select("a", "b").distinct(), texts))
    unfinished = found.where("open_block IS NOT NULL").select(
        F.col("open_block").alias("block")).distinct()
    if not unfinished.isEmpty():
        # Blocks with many possible links gave a spanning forest of them; now the
        # pairs that true links have not connected yet.
        groups = connected_components(links)
        rest = (members.join(unfinished, "block", "left_semi").join(groups, "doc_id", "left")
                .withColumn("known", F.coalesce("component_id", "doc_id")).drop("component_id"))
        more = possible_links(rest, True).select("a", "b").distinct()
        links = links.unionAll(_true_links(cut_lineage(more), texts))
    reached = sets.join(connected_components(links).withColumnRenamed("doc_id", "node"),
                        "node", "left").select(
        "set_key", F.coalesce("component_id", "node").alias("component_id"))
    linked = with_set.select("doc_id", "n_shingles", "set_key").join(reached, "set_key")
    alone = sketches.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "n_shingles", "component_id").unionAll(alone)
