"""Document fingerprints as hash trees over paragraphs and sections.

A text is cut into paragraphs (after each line end, and within a line after
each sentence end, so that one long line also has branches). Each paragraph has
a digest, ``SECTION`` digests in a row make the digest of a section, and those
of all sections make the root. A fingerprint lists root, section and paragraph
digests from left to right: equal roots mean equal texts, and differing
branches show where two texts differ.

Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION = 8  # paragraphs in a section
PARAGRAPH_ENDS = r"(?<=\n)|(?<=[.!?] )"
DIGITS = 12  # hex digits of a listed section or paragraph digest


def fingerprint(text: Column) -> Column:
    """``root:sections:paragraphs`` of a text; null counts as empty.

    The root is a full SHA-256 over the full section digests, which cover the
    full paragraph digests. The lists hold the first ``DIGITS`` hex digits each.
    """
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_ENDS),
                             lambda p: F.sha2(p, 256))
    tree = F.transform(F.array(paragraphs), lambda leaves: F.struct(
        leaves.alias("leaves"),
        F.transform(F.sequence(F.lit(1), F.size(leaves), F.lit(SECTION)),
                    lambda at: F.sha2(F.array_join(F.slice(leaves, at, SECTION), ""), 256))
        .alias("sections")))[0]
    return F.transform(F.array(tree), lambda t: F.concat_ws(
        ":", F.sha2(F.array_join(t["sections"], ""), 256),
        F.array_join(F.transform(t["sections"], lambda d: F.left(d, F.lit(DIGITS))), ","),
        F.array_join(F.transform(t["leaves"], lambda d: F.left(d, F.lit(DIGITS))), ",")))[0]


def root(fingerprint: Column) -> Column:
    return F.substring_index(fingerprint, ":", 1)


def branches(fingerprint: Column, level: str = "paragraphs") -> Column:
    """The digests of one level, ``sections`` or ``paragraphs``, from left to right."""
    part = {"sections": 1, "paragraphs": 2}[level]
    return F.split(F.split(fingerprint, ":")[part], ",")


def likeness(one: Column, other: Column) -> Column:
    """Share of equal paragraphs of two fingerprints: 1 for equal roots, 0 for nothing in common."""
    a, b = branches(one), branches(other)
    common = F.size(F.array_intersect(a, b))
    return F.when(root(one) == root(other), 1.0).otherwise(
        common / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)), common + 1))


def edited_sections(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the sections that differ between two fingerprints."""
    pairs = F.arrays_zip(branches(one, "sections").alias("a"), branches(other, "sections").alias("b"))
    marks = F.transform(pairs, lambda p, i: F.when(~p["a"].eqNullSafe(p["b"]), i))
    return F.array_compact(marks)
