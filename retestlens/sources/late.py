"""Merging late log deliveries without adding re-sent copies twice.

A late row is new unless it equals an existing log row in all 13 columns
(NULL equal to NULL, text compared as is). Only the load dates the late rows
touch are read from the log, which on a table partitioned by ``dt`` prunes every
other partition at the scan. Of those, the rows whose hash is that of a late row
are kept at once, so the log itself is not shuffled; what is left on both sides
is de-duplicated, combined map-side, so a row re-sent a million times meets the
exact comparison as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retestlens.sources.ingest import read_raw_table
from retestlens.sources.lineage import cut_lineage
from retestlens.sources.matching import not_among
from retestlens.sources.schema import RAW_COLUMNS
from retestlens.sources.sinks import write_partitioned


def new_late_rows(log: DataFrame, late: DataFrame, earliest: tuple[str, ...] = ()) -> DataFrame:
    """Distinct late rows (``received_at`` ignored) that are not exact copies of a log row.

    Of the columns in ``earliest``, the smallest value among a row's copies is added.
    """
    arriving = late.select(*RAW_COLUMNS, *earliest)
    arriving = arriving.groupBy(*RAW_COLUMNS).agg(*[F.min(c).alias(c) for c in earliest]) if earliest else arriving.distinct()
    return not_among(arriving, log, RAW_COLUMNS).select(*RAW_COLUMNS, *earliest)


def late_arrival_merge(log: DataFrame, late: DataFrame, keep: bool = False) -> DataFrame:
    """Every log row, repeats kept, plus each new distinct late row.

    With ``keep`` the new rows are found at once and kept in the shared
    checkpoint folder, for a merged log that is read several times.
    """
    new = new_late_rows(log, late)
    return log.select(*RAW_COLUMNS).unionByName(cut_lineage(new) if keep else new)


def merge_late_into_table(spark: SparkSession, table: str, late: DataFrame) -> None:
    """Append the new late rows to the raw log table; merging the same rows again adds nothing.

    Rows are never changed, only added, so an append is the whole upsert, and a
    merge stopped part-way is finished by running it again.
    """
    days = [r["dt"] for r in late.select("dt").distinct().collect()]  # at most one per calendar day
    new = new_late_rows(read_raw_table(spark, table).where(F.col("dt").isin(days)), late)
    write_partitioned(new, table, mode="append")


# Check SQL (DuckDB) for the merged log: set difference treats NULLs as equal.
_COLS = ", ".join(RAW_COLUMNS)
MERGED_LOG_CTE = f"""
merged_log AS (
    SELECT {_COLS} FROM inspection_log
    UNION ALL
    (SELECT DISTINCT {_COLS} FROM late_attempts EXCEPT SELECT {_COLS} FROM inspection_log)
)"""
LATE_ARRIVAL_MERGE_SQL = "WITH " + MERGED_LOG_CTE + "\nSELECT * FROM merged_log"
