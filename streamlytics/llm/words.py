"""Words of texts as the lexical operators read them: runs of ASCII letters and
digits and of anything beyond ASCII, with A to Z in lower case."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEPT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text in order; none for null."""
    return text.translate(_KEPT).split() if text else []


def item_blocks(items: DataFrame, most_bytes: int) -> list[DataFrame]:
    """The distinct rows ``item_id, text`` of a query set, in blocks of about ``most_bytes``.

    Rows without an id or a text are left out. A block goes to every task whole,
    so its size is bounded here: by ``most_bytes`` and the longest item.
    """
    rows = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        "item_id", F.col("text").cast("binary").alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / most_bytes))
    return [rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n) for n in range(blocks)]
