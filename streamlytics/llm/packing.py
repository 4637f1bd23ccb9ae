"""Packing of documents into token sequences of one length with a controlled mixture.

Documents are dealt out and ordered by a hash, so that every partition meets all
sources at all times, however the input is sorted.
Every partition holds one queue of tokenized documents per source. A window
credits each source with its target share of the window's tokens; then the
source that is owed most gives tokens until the window is full, and a document
is cut only where a window ends. What a source gave too much or too little
stays on its account for the next windows. What is left of a partition, less
than one window, goes on together with the accounts of its sources to a second
pass that packs the rests of many partitions.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from struct import pack
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.session import cut_lineage, run_folder

# Runs without spaces; letters that only marks follow are a run of their own, as the
# tokenizer cuts between the two.
WORDS = re.compile(
    r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-&(-/:-@\[-`{-~]*(?:[ \n]|\Z))|[^ \n]+"
).findall
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, source string"
)
RESTS = PIECES + ", ids binary, share double, credit double, pack int"
RESTS_PER_PACK = 256  # partitions whose rests are packed together


class WordIds(dict):
    """Token ids (little-endian, 32 bits each) of each word seen so far."""

    def __init__(self, tokenizer_path: str, keep: int = 300_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer, self.keep = Tokenizer.from_file(tokenizer_path), keep
        self.merge = self.tokenizer.model.tokenize
        self.byte_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        letters = stem.lower()
        if "Σ" in stem or not letters.isalpha() or not is_normalized("NFC", stem):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif stem != word:  # the tokenizer cuts between letters and marks
            return self.remember(word, self[stem] + self[word[len(stem):]])
        else:  # one word of letters: straight to the merges
            if not letters.isascii():
                letters = self.byte_letters(letters)[0][0]
            ids = [token.id for token in self.merge(letters)]
        return self.remember(word, pack(f"<{len(ids)}I", *ids))

    def remember(self, word: str, ids: bytes) -> bytes:
        if len(word) < 40:
            if len(self) >= self.keep:
                self.clear()
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """Ids of a whole text: no token crosses a space or line end."""
        return b"".join(map(self.__getitem__, WORDS(text)))


_loaded: dict[str, WordIds] = {}


def load_words(tokenizer_path: str) -> WordIds:
    """The tokenizer with its remembered words; one per Python worker."""
    if tokenizer_path not in _loaded:
        _loaded[tokenizer_path] = WordIds(tokenizer_path)
    return _loaded[tokenizer_path]


class Mixer:
    """Source queues of one partition and the tokens that each source is owed.

    A source has a slot while documents of it wait. Its account holds what it is
    owed without its share of the windows filled so far, which grows for all alike.
    """

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.waiting, self.due = window, first_sequence, 0, 0
        self.slots: dict[str | None, int] = {}
        self.accounts: dict[str | None, float] = {}  # of sources without a slot
        self.share, self.owed = np.zeros(0), np.zeros(0)  # by slot; no source: nothing is owed
        self.queues: list[deque] = []
        self.free: list[int] = []
        self.pieces: list[tuple] = []

    def open(self, source: str | None, share: float) -> int:
        if not self.free:
            more = max(16, len(self.queues))
            self.free = list(range(len(self.queues) + more - 1, len(self.queues) - 1, -1))
            self.queues += [deque() for _ in range(more)]
            self.share = np.append(self.share, np.zeros(more))
            self.owed = np.append(self.owed, np.full(more, -np.inf))
        slot = self.slots[source] = self.free.pop()
        self.share[slot], self.owed[slot] = share, self.accounts.pop(source, 0.0)
        return slot

    def close(self, source: str | None) -> None:
        slot = self.slots.pop(source)
        self.accounts[source], self.owed[slot] = float(self.owed[slot]), -np.inf
        self.free.append(slot)

    def add(self, doc_id: int, source: str | None, share: float, start: int, total: int, ids: bytes) -> None:
        slot = self.slots.get(source)
        if slot is None:
            slot = self.open(source, share)
        self.queues[slot].append((doc_id, source, start, total, ids))
        self.waiting += len(ids) // 4

    def fill(self) -> None:
        """Fill one window, or what the waiting tokens give of it."""
        self.due += self.window
        credit = self.owed + self.share * self.due
        offset = 0
        while offset < self.window and self.waiting:
            slot = int(np.argmax(credit))
            queue = self.queues[slot]
            doc_id, source, start, total, ids = queue.popleft()
            n = min(len(ids) // 4, self.window - offset)
            self.pieces.append(
                (doc_id, start, n, crc32(ids[:4 * n]), total, self.sequence, offset, source))
            self.owed[slot] -= n
            credit[slot] -= n
            if 4 * n < len(ids):
                queue.appendleft((doc_id, source, start + n, total, ids[4 * n:]))
            elif not queue:
                self.close(source)
                credit[slot] = -np.inf
            self.waiting -= n
            offset += n
        self.sequence += 1

    def take_pieces(self) -> pa.RecordBatch:
        rows, self.pieces = self.pieces, []
        columns = list(zip(*rows, strict=True)) or [()] * 8
        return _batch([*columns, [None] * len(rows), [0.0] * len(rows), [0.0] * len(rows), [None] * len(rows)])

    def rests(self, pack: int) -> pa.RecordBatch:
        """Documents still waiting, the first of each source with what it is owed."""
        rows = []
        for slot in self.slots.values():
            share, credit = float(self.share[slot]), float(self.owed[slot] + self.share[slot] * self.due)
            for doc_id, source, start, total, ids in self.queues[slot]:
                rows.append((doc_id, start, len(ids) // 4, None, total, None, None, source, ids, share,
                             credit, pack))
                credit = 0.0
        return _batch(list(zip(*rows, strict=True)) or [()] * 12)


def _batch(columns: list) -> pa.RecordBatch:
    long = pa.int64()
    types = [long] * 7 + [pa.string(), pa.binary(), pa.float64(), pa.float64(), pa.int32()]
    names = [part.split()[0] for part in RESTS.split(", ")]
    arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names)


def source_shares(docs: DataFrame, given: dict[str | None, float] | None = None) -> DataFrame:
    """``source, share``: the target share of the tokens of every source of ``docs``.

    Sources that are not ``given`` one have what these leave of 1, each in
    proportion to its text: by default the mixture stays as it is. The table is
    written, so that Spark knows its size when it joins it to the documents.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "source_sizes")
    named = [(source, float(share)) for source, share in (given or {}).items()]
    left = max(0.0, 1.0 - sum(share for _, share in named))
    fixed = F.broadcast(spark.createDataFrame(named, "name string, fixed double"))  # the caller's own few
    (docs.groupBy(docs["source"].cast("string").alias("source"))
     .agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes"))
     .join(fixed, F.col("source").eqNullSafe(F.col("name")), "left").write.parquet(folder))
    sizes = spark.read.parquet(folder)
    total = sizes.where("fixed IS NULL").agg(F.sum("bytes")).first()[0] or 1
    return sizes.select("source", F.coalesce("fixed", F.col("bytes") * (left / total)).alias("share"))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    end_id: int = 2,
    shares: dict[str | None, float] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; one row per piece.

    A piece is ``length`` ids of document ``doc_id`` from its id number
    ``start`` on, at ``offset`` in sequence ``sequence_id``; ``ids_crc32`` is
    the checksum of its ids as little-endian 32-bit numbers and ``doc_tokens``
    the length of the whole document with its end id. All ids of all documents
    lie in exactly one piece. All sequences are full but one for each
    ``RESTS_PER_PACK`` partitions.

    ``shares`` gives sources a target share of the tokens, and those that it does
    not name have their part of what is left of 1; by default all sources keep
    their own. There may be any number of sources. Reads ``doc_id``, ``source`` and ``text`` and
    ignores other columns. A null or empty text is a document of the end id
    alone; null sources are a source of their own; repeated rows are packed as
    often as they come; an empty table gives no rows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_words(tokenizer_path)
        partition = TaskContext.get().partitionId()
        mixer = Mixer(window, partition << 32)
        for batch in batches:
            for doc_id, source, text, share in zip(*batch.columns, strict=True):
                ids = words.text(text.as_py() or "") + end
                mixer.add(doc_id.as_py(), source.as_py(), share.as_py(), 0, len(ids) // 4, ids)
                while mixer.waiting >= 256 * window:
                    mixer.fill()
            yield mixer.take_pieces()
        while mixer.waiting >= window:
            mixer.fill()
        yield mixer.take_pieces()
        yield mixer.rests(partition // RESTS_PER_PACK)

    def pack_rests(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["doc_id"] or 0, r["start"]))
        mixer = Mixer(window, (1 << 30 | rows[0]["pack"]) << 32)
        for r in rows:
            mixer.add(r["doc_id"], r["source"], r["share"], r["start"], r["doc_tokens"], r["ids"])
            mixer.owed[mixer.slots[r["source"]]] += r["credit"]
        while mixer.waiting:
            mixer.fill()
        return pa.Table.from_batches([mixer.take_pieces()])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       docs["source"].cast("string").alias("source"), docs["text"].alias("text"))
    targets = source_shares(docs, shares)
    # Each source is in every partition, and comes at all times there: a partition
    # receives the rows of one input file after another. Repeats are told apart by row.
    place = F.xxhash64("doc_id", "text")
    mixed = (
        rows.withColumn("turn", F.xxhash64(place, F.monotonically_increasing_id()))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .repartition(place).sortWithinPartitions("turn").select("doc_id", "source", "text", "share"))
    packed = cut_lineage(mixed.mapInArrow(pack_partition, RESTS))
    rests = packed.where("pack IS NOT NULL").groupBy("pack").applyInArrow(pack_rests, RESTS)
    names = [part.split()[0] for part in PIECES.split(", ")]
    return packed.where("pack IS NULL").select(*names).unionAll(rests.select(*names))
