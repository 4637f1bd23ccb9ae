"""Chat template with reversible escaping and a loss mask, assembled column by column.

A turn is written as ``<|role|>``, a line end, its text, ``</s>`` and a line
end. Control strings inside a text get a ``~`` after their first character, so
that they mark nothing; reading back takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

HEAD, HEAD_END, TURN_END = "<|", "|>\n", "</s>\n"
CONTROL = r"(/?s>|/?INST\]|\|)"  # what follows "<" or "[" in a control string
TURNS = "conv_id long, turn long, formatted string, loss_start long, loss_length long"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
           "loss_sha256 string, formatted_chars long")
BYTES_AT_ONCE = 4 << 20


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])(~*)" + CONTROL, r"\1~\2\3")


def unescape(text: str) -> str:
    return re.sub(r"([<\[])~(~*)" + CONTROL, r"\1\2\3", text)


def _role_marks(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(roles, "~", "~0"), "|", "~1")


def _read_role(mark: str) -> str:
    return mark.replace("~1", "|").replace("~0", "~")


def _bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Data of a string array with the start and length of each value."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int32)[strings.offset:strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8), at[:-1].astype(np.int64), np.diff(at).astype(np.int64)


def assemble(parts: list[pa.Array | str]) -> tuple[pa.Array, list[np.ndarray]]:
    """Concatenate ``parts`` row by row into one preallocated string buffer.

    A part is a column of strings or one string for all rows. Also returns
    where each part starts within its row.
    """
    rows = next(len(p) for p in parts if not isinstance(p, str))
    columns = []
    for part in parts:
        if isinstance(part, str):
            data = np.frombuffer(part.encode(), np.uint8)
            columns.append((data, np.zeros(rows, np.int64), np.full(rows, len(data))))
        else:
            columns.append(_bytes_of(part))
    lengths = np.array([length for _, _, length in columns])
    starts = np.cumsum(lengths, axis=0) - lengths
    ends = np.cumsum(lengths.sum(axis=0))
    offsets = np.append(0, ends).astype(np.int32)
    out = np.empty(int(offsets[-1]), np.uint8)
    for (data, source, length), start in zip(columns, starts, strict=True):
        # Byte i of all copied ones: where its row's bytes start, plus its place in the row.
        place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        out[place + np.repeat(offsets[:-1] + start, length)] = data[place + np.repeat(source, length)]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(out)]
    return pa.StringArray.from_buffers(rows, buffers[1], buffers[2]), list(starts)


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about ``BYTES_AT_ONCE``, or of one longer row."""
    for batch in batches:
        rows = max(1, len(batch) * BYTES_AT_ONCE // max(1, batch.nbytes))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One formatted row for each row of ``turns`` (``conv_id, turn, role, text``).

    The rows of a conversation stand together, in order of turn (then role and
    text); put one after another, their ``formatted`` strings are the
    conversation. ``loss_start`` and ``loss_length`` say which bytes of a
    formatted turn count for the loss: the text of each ``learn_from`` turn.
    Null roles and texts count as empty; rows with a null ``conv_id`` are one
    conversation; other columns are ignored. A conversation may be of any
    length: it is streamed, never held as a whole.
    """

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            roles = pc.fill_null(batch.column(2), "")
            texts = escape(pc.fill_null(batch.column(3), ""))
            formatted, starts = assemble([HEAD, _role_marks(roles), HEAD_END, texts, TURN_END])
            learned = pc.equal(roles, learn_from).to_numpy(zero_copy_only=False)
            length = np.where(learned, starts[4] - starts[3], 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), formatted,
                 pa.array(starts[3]), pa.array(length)],
                ["conv_id", "turn", "formatted", "loss_start", "loss_length"])

    rows = turns.select(turns["conv_id"].cast("long"), turns["turn"].cast("long"),
                        turns["role"].cast("string"), turns["text"].cast("string"))
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(form, TURNS))


class _Conversation:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.all, self.loss = sha256(), sha256()

    def read(self, formatted: str, loss_start: int, loss_length: int) -> None:
        mark, _, rest = formatted[len(HEAD):].partition(HEAD_END)
        text = unescape(rest[:-len(TURN_END)])
        self.all.update(f"{_read_role(mark)}\n{text}\n".encode())
        masked = formatted.encode()[loss_start:loss_start + loss_length].decode()
        masked = unescape(masked)
        self.loss.update(masked.encode())
        self.turns, self.chars = self.turns + 1, self.chars + len(formatted)
        self.loss_chars += len(masked)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the rows of :func:`format_turns` again: one row of counts and digests for
    each conversation, over all turns and over the text under the loss mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in DIGESTS.split(", ")]
        types = [pa.string() if "sha256" in name else pa.int64() for name in names]
        current = None
        for batch in batches:
            done = []
            for conv_id, _, text, start, length in zip(*batch.to_pydict().values(), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Conversation(conv_id)
                current.read(text, start, length)
            if done:
                yield _columns(done, names, types)
        if current:
            yield _columns([current.row()], names, types)

    return formatted.mapInArrow(read, DIGESTS)


def _columns(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
