"""Functions registered for SQL: a scalar hash, a token table function and a mean.

The first two are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so
Catalyst inlines them: they run JVM-side and work on streams too. The mean is
a pandas aggregate over partial sums and counts that the JVM has made before.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from streamlytics.functions.numeric import MEAN_DECIMAL
from streamlytics.functions.text import string_hash_sql

HASH_FUNCTION = "string_hash"
TOKEN_FUNCTION = "split_tokens"
MEAN_FUNCTION = "mean_of_states"


def java_string_hash(s: str, factor: int = 23) -> int:
    """``(h * factor)`` wrapped to signed 32 bits, ``h`` the JVM string hash
    (``h = 31 * h + u`` over UTF-16 code units, wrapping at 32 bits)."""
    data = s.encode("utf-16-be", "surrogatepass")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def register_hash_function(
    spark: SparkSession, name: str = HASH_FUNCTION, factor: int = 23, vectorized: bool = False
) -> str:
    """Register ``name(s STRING) -> INT``: the JVM string hash of ``s`` times
    ``factor``, wrapped to signed 32 bits. NULL gives NULL, '' gives 0.

    The function is pure SQL (higher-order array functions, no Python worker).
    With ``vectorized`` it is a pandas UDF fed by Arrow batches that hashes
    each distinct string of a batch once, for long strings that repeat.
    """
    if not vectorized:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
            f"RETURN {string_hash_sql('s', factor)}"
        )
        return name

    @F.pandas_udf("int")
    def hashed(s: pd.Series) -> pd.Series:
        uniques = {v: java_string_hash(v, factor) for v in s.dropna().unique()}
        return s.map(uniques).astype("Int32")

    spark.udf.register(name, hashed)
    return name


def register_token_function(spark: SparkSession, name: str = TOKEN_FUNCTION, separator: str = "_") -> str:
    """Register the table function ``name(s STRING) -> TABLE(word STRING, length INT)``.

    ``s`` is split at every match of the ``separator`` pattern as the JVM
    splits: trailing empty tokens dropped, leading and inner ones kept; a
    string without a match is one token (so '' gives one empty token), a
    string of separators only gives none, and NULL gives none. ``length``
    counts UTF-16 code units. Call it with ``FROM t, LATERAL name(t.col)``.
    """
    pattern = separator.replace("\\", "\\\\").replace("'", "\\'")
    # Trailing empty tokens are exactly what follows the last run of separators
    # at the end, so strip that run and split the rest; no array lambdas needed.
    stripped = f"regexp_replace(s, '(?:{pattern})+\\\\z', '')"
    tokens = (
        f"CASE WHEN s IS NULL THEN CAST(array() AS ARRAY<STRING>) "
        f"WHEN NOT s RLIKE '{pattern}' THEN array(s) "
        f"WHEN {stripped} = '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split({stripped}, '{pattern}', -1) END"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
        f"RETURNS TABLE (word STRING, length INT) "
        f"RETURN SELECT w AS word, CAST(octet_length(encode(w, 'UTF-16BE')) DIV 2 AS INT) AS length "
        f"FROM (SELECT explode({tokens}) AS w)"
    )
    return name


def register_mean_function(spark: SparkSession, name: str = MEAN_FUNCTION) -> str:
    """Register the SQL aggregate ``name(total, n, exact_total, exact_n) -> DOUBLE``:
    the mean of rows known by partial sums and counts.

    ``exact_total`` and ``exact_n`` cover the values that a decimal holds
    without loss; where these are all, the mean comes from the exact sum.
    Built-in aggregates make the partial states (see :func:`mean_query`), so
    only a few rows of each group reach this function.
    """

    @F.pandas_udf("double")
    def mean_of_states(total: pd.Series, n: pd.Series, exact_total: pd.Series, exact_n: pd.Series) -> float:
        rows = int(n.sum())
        if not rows:
            return None
        exact = int(exact_n.sum()) == rows
        return float(sum(exact_total.dropna()) if exact else total.sum()) / rows

    spark.udf.register(name, mean_of_states)
    return name


def mean_query(view: str, key: str, column: str, name: str = MEAN_FUNCTION, spread: str = "seq") -> str:
    """SQL for the mean of ``column`` per ``key`` of ``view`` by the registered
    aggregate, from up to 16 partial states per key, dealt out by ``spread``."""
    decimal = f"try_cast({column} AS {MEAN_DECIMAL})"
    exact = f"CASE WHEN CAST({decimal} AS DOUBLE) = {column} THEN {decimal} END"
    return (
        f"SELECT {key}, {name}(total, n, exact_total, exact_n) AS mean FROM ("
        f"SELECT {key}, sum({column}) AS total, count({column}) AS n, "
        f"sum({exact}) AS exact_total, count({exact}) AS exact_n "
        f"FROM {view} GROUP BY {key}, pmod({spread}, 16)) GROUP BY {key}"
    )


def register_python_mean(spark: SparkSession, name: str = "py_mean") -> str:
    """Register a pandas grouped-aggregate mean for SQL (Arrow batches).

    The slow path for aggregates that must be Python: each group arrives whole
    in one task, so keep it to small or pre-aggregated groups.
    """

    @F.pandas_udf("double")
    def py_mean(v: pd.Series) -> float:
        return float(v.mean()) if len(v) else float("nan")

    spark.udf.register(name, py_mean)
    return name


# Code of this module runs in Python workers; it travels with each task by
# value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
