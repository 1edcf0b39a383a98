"""Readers for the inspection log and its lookup tables.

Every reader takes a path or URI; any Hadoop file system the session can reach
works. The raw log is always read under the explicit 13-column schema so that a
file with a drifted schema fails loudly instead of silently retyping columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retestlens.sources.schema import LATE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw log (Parquet) with the fixed 13-column schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_late_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Read late deliveries: the 13 raw columns plus ``received_at``."""
    return spark.read.schema(LATE_SCHEMA).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup table (line_info, report_windows, error_code_info) as stored."""
    return spark.read.parquet(path)


def rows_source(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a raw log from literal rows in the 13-column order."""
    return spark.createDataFrame(list(rows), RAW_SCHEMA)


def pruned_load(
    spark: SparkSession,
    path: str,
    dt_from: int = 20250705,
    dt_to: int = 20250810,
    stations: Sequence[str] | None = None,
) -> DataFrame:
    """Load only a load-date range (inclusive) and optionally a station list.

    On a log partitioned by ``dt`` the range prunes whole directories; on a flat
    Parquet file both predicates are pushed to the scan and skip row groups by
    their statistics. Rows are returned raw and untyped.
    """
    df = read_raw_log(spark, path).where(F.col("dt").between(dt_from, dt_to))
    if stations is not None:
        df = df.where(F.col("station").isin(list(stations)))
    return df


# Check SQL (DuckDB) for the pruned load with default parameters.
PRUNED_LOAD_SQL = "SELECT * FROM inspection_log WHERE dt BETWEEN 20250705 AND 20250810"
