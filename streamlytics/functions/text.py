"""Column expressions with JVM string and number semantics, all JVM-side."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c: str | Column) -> Column:
    """A double as the shortest text that reads back to it, always with a
    fractional part: ``32.0``, ``-0.5``, ``1.0E-4``, ``1.0E7``."""
    return _col(c).cast("double").cast("string")


def record_text(id_col: str | Column, ts_col: str | Column, temp_col: str | Column) -> Column:
    """The record's string form ``sensor(id,ts,temperature)``; NULLs print as ``null``."""
    null = F.lit("null")
    return F.concat(
        F.lit("sensor("),
        F.coalesce(_col(id_col), null),
        F.lit(","),
        F.coalesce(_col(ts_col).cast("string"), null),
        F.lit(","),
        F.coalesce(double_text(temp_col), null),
        F.lit(")"),
    )


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units (an emoji counts 2), as the JVM counts it."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def string_hash_sql(arg: str, factor: int) -> str:
    """SQL for ``(h * factor)`` wrapped to signed 32 bits, where ``h`` is the
    JVM string hash: ``h = 31 * h + u`` over the UTF-16 code units ``u``.

    The string is encoded once; units are read as 4-hex-digit groups of its
    UTF-16BE bytes and folded in BIGINT modulo 2^32, so no step overflows. The
    factor and the sign are applied at the end.
    """
    scaled = f"h * {int(factor) % 4294967296} % 4294967296"
    if factor % 4294967296 >= 1 << 31:  # the product could pass 64 bits
        scaled = f"CAST(CAST(h AS DECIMAL(20,0)) * {int(factor) % 4294967296} % 4294967296 AS BIGINT)"
    return (
        f"CASE WHEN {arg} = '' THEN 0 ELSE "
        f"transform(array(hex(encode({arg}, 'UTF-16BE'))), x -> "
        f"aggregate(sequence(1, length(x), 4), CAST(0 AS BIGINT), "
        f"(h, i) -> (h * 31 + CAST(conv(substr(x, i, 4), 16, 10) AS BIGINT)) % 4294967296, "
        f"h -> CAST(({scaled} + 2147483648) % 4294967296 - 2147483648 AS INT)))[0] END"
    )


def string_hash(column: str, factor: int = 23) -> Column:
    """Column form of :func:`string_hash_sql` over a named column (NULL in, NULL out)."""
    return F.expr(string_hash_sql(sql_name(column), factor))


def sql_name(column: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + column.replace("`", "``") + "`"


def java_split(c: str | Column, pattern: str = "_") -> Column:
    """Tokens as the JVM's ``String.split(pattern)`` returns them.

    Every match splits; trailing empty tokens are dropped, leading and inner
    ones kept. A string without any match (the empty string included) is one
    token; a string of separators only gives no tokens. NULL gives NULL.
    """
    s = _col(c)
    stripped = F.regexp_replace(s, f"(?:{pattern})+\\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(~s.rlike(pattern), F.array(s))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, pattern, -1))
    )


@lru_cache(maxsize=1)
def unicode_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, as two
    aligned strings for ``translate``; derived from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: str | Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII value."""
    src, dst = unicode_digits()
    return F.translate(_col(c), src, dst)
