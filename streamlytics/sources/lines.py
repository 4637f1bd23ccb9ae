"""Raw line ingestion: validate, type, and set bad lines aside.

Every line yields exactly one outcome: a typed row, or a quarantine row with
the first check it failed. The checks are column expressions, so they run
inside whole-stage codegen on batch tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.functions.text import ascii_digits

# An optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain or exponent-form decimal number (no NaN, Infinity, hex or suffixes).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Characters at or below U+0020, as the JVM's String.trim removes them.
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A date and time of day in ASCII digits.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# An optional sign, then decimal digits of any script (Unicode category Nd).
UNICODE_INTEGER_PATTERN = r"^[+-]?\p{Nd}+\z"

REASON_FIELDS = "too_few_fields"
REASON_TS = "bad_ts"
REASON_TEMPERATURE = "bad_temperature"


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each computed once per row.

    Spark moves a filter before the projection whose columns it tests and repeats
    their expressions there; it does not move one before a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def integer_field(c: Column, type_name: str = "bigint") -> Column:
    """The field as an integer of ``type_name``, or NULL unless it is an
    optional sign and ASCII digits within that type's range."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def finite_number(c: Column) -> Column:
    """The field as a finite double, or NULL unless it is a plain or
    exponent-form decimal number whose value is finite."""
    v = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)



def utc_seconds(c: Column) -> Column:
    """Epoch seconds of a UTC time written ``yyyy-MM-ddTHH:mm:ss``; NULL for anything else."""
    return F.when(c.rlike(TIME_PATTERN), F.unix_seconds(F.concat(c, F.lit("Z")).try_cast("timestamp")))


def check_reading_lines(lines: DataFrame, line: str = "line", lenient: bool = False) -> DataFrame:
    """Split each line at every comma (no quoting, no trimming of id or ts) and
    type fields 0-2; extra fields are ignored.

    Adds ``id``, ``ts``, ``temperature`` and ``reason``: NULL for a valid line,
    else the first failed check -- ``too_few_fields``, ``bad_ts`` (field 1 not
    a 64-bit integer) or ``bad_temperature`` (field 2, trimmed of characters at
    or below U+0020, not a finite number).

    ``lenient`` also reads three other notations: semicolons between the fields
    of a line without a comma, characters at or below U+0020 around the time, and
    a time as :func:`utc_seconds` reads it. Valid lines mean the same either way.
    """
    text = F.col(line)
    parts = F.split(text, ",", -1)
    if lenient:
        parts = F.when(F.contains(text, F.lit(",")), parts).otherwise(F.split(text, ";", -1))
    # Each expensive step is its own projection, so every regex runs once per line.
    split = lines.select("*", parts.alias("_parts"))
    time = F.get("_parts", 1)
    fields = split.select(
        "*",
        F.get("_parts", 0).alias("id"),
        (F.regexp_replace(time, CONTROL_EDGES, "") if lenient else time).alias("_f1"),
        F.regexp_replace(F.get("_parts", 2), CONTROL_EDGES, "").alias("_f2"),
        F.size("_parts").alias("_n"),
    )
    ts = integer_field(F.col("_f1"))
    if lenient:
        ts = F.coalesce(ts, utc_seconds(F.col("_f1")))
    typed = with_once(fields, ts=ts, temperature=finite_number(F.col("_f2")))
    reason = (
        F.when(F.col("_n") < 3, F.lit(REASON_FIELDS))
        .when(F.col("ts").isNull(), F.lit(REASON_TS))
        .when(F.col("temperature").isNull(), F.lit(REASON_TEMPERATURE))
    )
    return typed.select("*", reason.alias("reason")).drop("_parts", "_f1", "_f2", "_n")


def valid_readings(checked: DataFrame) -> DataFrame:
    """Typed readings ``seq, id, ts, temperature`` of the valid lines."""
    return checked.where(F.col("reason").isNull()).select("seq", "id", "ts", "temperature")


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """The invalid lines, unchanged, with their first failed check."""
    return checked.where(F.col("reason").isNotNull()).select("seq", "file_name", "line", "reason")


def repaired_readings(quarantined: DataFrame) -> DataFrame:
    """Readings ``seq, id, ts, temperature`` of those invalid lines that only differ in notation."""
    lines = quarantined.select("seq", "line")
    return valid_readings(check_reading_lines(lines, lenient=True))


def fail_on_invalid(checked: DataFrame, what: str = "line") -> DataFrame:
    """Fail the job at an invalid row instead of setting it aside.

    The error is part of the ``seq`` projection, so the optimizer cannot drop it.
    """
    guarded = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(
            F.concat(F.lit(f"invalid {what} at seq "), F.col("seq").cast("string"),
                     F.lit(": "), F.col("reason"))
        ),
    ).otherwise(F.col("seq")).cast("bigint")
    return checked.withColumn("seq", guarded)


def parse_reading_lines(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed readings from raw lines; ``on_error`` is ``"quarantine"`` (skip bad
    lines; see :func:`quarantined_lines`) or ``"fail"``."""
    checked = check_reading_lines(lines)
    if on_error == "fail":
        # No filter: every row passes the guard, so any invalid one raises.
        return fail_on_invalid(checked).select("seq", "id", "ts", "temperature")
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    return valid_readings(checked)


def check_int_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``value INT`` and ``reason`` (NULL when valid).

    A valid line is an optional sign and one or more decimal digits of any
    script, read by digit value, with nothing else, within signed 32 bits.
    """
    c = F.col(line)
    value = F.when(c.rlike(UNICODE_INTEGER_PATTERN), ascii_digits(c).try_cast("int"))
    reason = F.when(~c.rlike(UNICODE_INTEGER_PATTERN), F.lit("not_an_integer")).when(
        value.isNull(), F.lit("out_of_range")
    )
    return lines.select("*", value.alias("value"), reason.alias("reason"))


def parse_int_lines(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """``seq, value`` for every valid integer line."""
    checked = check_int_lines(lines)
    if on_error == "fail":
        return fail_on_invalid(checked).select("seq", "value")
    return checked.where(F.col("reason").isNull()).select("seq", "value")


def check_poison(lines: DataFrame, prefix: str = "mkl", line: str = "line") -> DataFrame:
    """Adds ``reason = 'poison'`` to lines whose first characters are exactly
    ``prefix`` (case-sensitive, untrimmed); NULL otherwise."""
    return lines.select(
        "*", F.when(F.col(line).startswith(prefix), F.lit("poison")).alias("reason")
    )


def poison_guard(lines: DataFrame, prefix: str = "mkl", on_error: str = "quarantine") -> DataFrame:
    """Pass lines through unchanged, stopping at (``fail``) or skipping
    (``quarantine``) those that start with the poison prefix."""
    checked = check_poison(lines, prefix)
    if on_error == "fail":
        return fail_on_invalid(checked, "poison line").select("seq", "line")
    return checked.where(F.col("reason").isNull()).select("seq", "line")
