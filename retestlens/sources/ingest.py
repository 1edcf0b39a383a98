"""Loading raw log files into the typed log table, with a quarantine for unusable rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retestlens.functions.columns import is_blank, parse_time
from retestlens.operators.normalize import typed_projection
from retestlens.sources.readers import read_raw_log
from retestlens.sources.schema import EVENT_COLUMNS, EVENT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from retestlens.sources.sinks import write_partitioned


def rejection_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: 'bad_time', else 'blank_unit', else NULL for usable rows."""
    reason = F.when(parse_time("inspected_at").isNull(), F.lit("bad_time")).when(
        is_blank("unit_id"), F.lit("blank_unit")
    )
    return raw.withColumn("reason", reason)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot enter the analysis, with the first failing check as the reason."""
    return rejection_reason(raw).where(F.col("reason").isNotNull()).select("reason", *RAW_COLUMNS)


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Usable rows, typed; no time window."""
    typed = typed_projection(raw)
    return typed.where(F.col("epoch_s").isNotNull() & ~is_blank("unit_id")).select(*EVENT_COLUMNS)


def ingest_log(spark: SparkSession, source: str, table: str, quarantine: str) -> None:
    """Load raw files under the fixed schema into ``table`` (typed, by dt) and ``quarantine`` (raw + reason).

    Both writes replace only the load dates present in the source, so loading
    the same files again leaves each table as it was. Where a corrected file has
    no bad rows left for a date, a single row without a reason replaces the old
    ones; :func:`read_quarantine` leaves it out.
    """
    raw = read_raw_log(spark, source)
    write_partitioned(accepted_rows(raw), table)
    rejected = rejected_rows(raw)
    loaded = raw.select("dt").distinct().where(F.col("dt").isin(_quarantined_dates(spark, quarantine)))
    cleared = loaded.join(rejected, "dt", "left_anti")
    write_partitioned(rejected.unionByName(cleared, allowMissingColumns=True), quarantine)


def _quarantined_dates(spark: SparkSession, quarantine: str) -> list[int]:
    """Load dates with rejected rows so far, one per calendar day at most."""
    try:
        return [r["dt"] for r in read_quarantine(spark, quarantine).select("dt").distinct().collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rejected rows written by :func:`ingest_log`, with their reason."""
    schema = StructType([StructField("reason", StringType()), *RAW_SCHEMA.fields])
    return spark.read.schema(schema).parquet(quarantine).where(F.col("reason").isNotNull()).select("reason", *RAW_COLUMNS)


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the typed log table in its published column order."""
    return spark.read.schema(EVENT_SCHEMA).parquet(table).select(*EVENT_COLUMNS)


def stage_raw_log(spark: SparkSession, source: str, table: str) -> None:
    """Load raw files as they are into a raw table partitioned by load date."""
    write_partitioned(read_raw_log(spark, source), table)


def read_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a raw table written by :func:`stage_raw_log` in the 13-column order."""
    return spark.read.schema(RAW_SCHEMA).parquet(table).select(*RAW_COLUMNS)


# Check SQL (DuckDB) for ingestion.
_RAW_TS_SQL = "CASE WHEN regexp_full_match(inspected_at, '[0-9]{14}') THEN try_strptime(inspected_at, '%Y%m%d%H%M%S') END"

REJECTED_ROWS_SQL = f"""SELECT reason, {", ".join(RAW_COLUMNS)} FROM (
    SELECT *, CASE WHEN {_RAW_TS_SQL} IS NULL THEN 'bad_time'
                   WHEN unit_id IS NULL OR unit_id IN ('', 'null') THEN 'blank_unit' END AS reason
    FROM inspection_log
) WHERE reason IS NOT NULL"""

INGEST_LOG_SQL = f"""SELECT dt, ts AS inspected_at, CAST(epoch(ts) AS BIGINT) AS epoch_s, unit_id, model, line, reader_ip,
       jig, test_name, upper(result) AS result, fail_item, station, error_code, TRY_CAST(duration AS DOUBLE) AS duration
FROM (SELECT *, {_RAW_TS_SQL} AS ts FROM inspection_log)
WHERE ts IS NOT NULL AND NOT (unit_id IS NULL OR unit_id IN ('', 'null'))"""
