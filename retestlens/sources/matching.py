"""Narrowing a large table to the rows that can match a much smaller one, and dealing it out to tasks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retestlens.functions.columns import null_safe_equal_all

#: Up to so many different keys are sent to every executor, about 50 bytes each.
MAX_SENT_KEYS = 8_000_000

#: A task may sort its rows several times over, a few hundred bytes each, so a larger table gets more tasks, not larger ones.
TASK_ROWS = 150_000


def deal_out(rows: DataFrame, n_rows: int, *columns: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` (about ``n_rows``) shuffled by ``columns``, to as many tasks as keep each near ``task_rows`` rows.

    Where the cores at hand get fewer rows than that, the number is left to Spark.
    """
    spark = rows.sparkSession
    tasks = -(-n_rows // task_rows)
    usual = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *columns) if tasks > usual else rows.repartition(*columns)


def set_apart(rows: DataFrame, wanted: DataFrame, columns: Sequence[str], max_keys: int = MAX_SENT_KEYS) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may equal a row of ``wanted`` in ``columns``, and those that surely do not.

    An exact join of the first part has to follow. It then shuffles few rows,
    since ``rows`` are told apart where they are read, by the 64-bit hashes of
    ``wanted``. NULLs are equal here. With more than ``max_keys`` hashes all
    rows are in the first part.
    """
    key = F.xxhash64(*columns).alias("_key")
    keys = wanted.select(key).distinct()
    if keys.count() > max_keys:
        return rows, rows.where(F.lit(False))
    parts = [rows.select("*", key).join(F.broadcast(keys), "_key", how).drop("_key") for how in ("left_semi", "left_anti")]
    return parts[0], parts[1]


def possible_matches(rows: DataFrame, wanted: DataFrame, columns: Sequence[str], max_keys: int = MAX_SENT_KEYS) -> DataFrame:
    """All of ``rows`` that equal a row of ``wanted`` in ``columns``, and possibly others (see :func:`set_apart`)."""
    return set_apart(rows, wanted, columns, max_keys)[0]


def not_among(arriving: DataFrame, known: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``arriving`` that equal no row of ``known`` in ``columns``, NULL equal to NULL."""
    known = possible_matches(known.select(*columns), arriving, columns).distinct()
    a, k = arriving.alias("a"), known.alias("k")
    return a.join(k, null_safe_equal_all(a, k, columns), "left_anti").select(*[F.col(f"a.{c}").alias(c) for c in arriving.columns])
