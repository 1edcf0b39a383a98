"""Continuous ingestion and monitoring of the arriving inspection log.

Log files land in a folder; Structured Streaming picks them up with the fixed
13-column schema. Each micro-batch is merged into a table partitioned by load
date and a hash of the unit with ``foreachBatch``:

* accepted rows are appended unless an identical raw row (all 13 columns,
  NULL equal to NULL) is already in the table, so re-sent copies and replayed
  batches add nothing. The table keeps each value once: the time in seconds and
  the raw text of results and durations, typed when they are read. A batch is shuffled once, by the folders its
  rows go to, where equal rows meet; the table is read only for the load dates
  the batch touches, and there is no per-row state in the state store;
* rejected rows go to a quarantine folder, one sub-folder per batch, replaced
  if the batch is replayed.

Every query keeps its progress in a checkpoint folder, so after a stop it
resumes where it left off and neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from retestlens.functions.columns import parse_duration
from retestlens.operators.normalize import accepted, typed_projection
from retestlens.operators.params import RETRY_CODE
from retestlens.sources.ingest import rejection_reason
from retestlens.sources.late import merge_late_into_table
from retestlens.sources.matching import deal_out, not_among, possible_matches
from retestlens.sources.schema import EVENT_COLUMNS, EVENT_SCHEMA, LATE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from retestlens.sources.sinks import write_partitioned

#: The raw text of ``result`` and ``duration``, which their typed values do not tell.
TEXTS = ("result_text", "duration_text")
#: Rows equal in these columns are equal in all 13 raw ones: only one text of 14 digits gives a time.
IDENTITY = tuple(c for c in EVENT_COLUMNS if c not in ("inspected_at", "result", "duration")) + TEXTS
TABLE_SCHEMA = StructType(
    [f for f in EVENT_SCHEMA.fields if f.name in IDENTITY]
    + [StructField(c, StringType(), True) for c in TEXTS]
    + [StructField("unit_bucket", IntegerType(), True)]
)

#: Units are spread over this many folders of each load date, so that a few units' history is read from few of them.
UNIT_BUCKETS = 32


def unit_bucket() -> Column:
    """The folder number that holds a unit's rows."""
    return F.pmod(F.xxhash64("unit_id"), F.lit(UNIT_BUCKETS)).cast("int")


def _read_table(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(TABLE_SCHEMA).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def typed_rows(stored: DataFrame) -> DataFrame:
    """Rows of the log table in the typed columns."""
    return stored.select(
        "*",
        F.timestamp_seconds("epoch_s").alias("inspected_at"),
        F.upper("result_text").alias("result"),
        parse_duration("duration_text").alias("duration"),
    ).select(*EVENT_COLUMNS)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested log in the typed column order."""
    return typed_rows(spark.read.schema(TABLE_SCHEMA).parquet(table))


def read_histories(spark: SparkSession, table: str, units: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """All ingested rows of ``units``, read from their folders only; at most ``UNIT_BUCKETS`` folder numbers are fetched.

    Of ``stations``, a small table of (model, station), only those are kept.
    """
    folders = [r["unit_bucket"] for r in units.select(unit_bucket().alias("unit_bucket")).distinct().collect()]
    stored = spark.read.schema(TABLE_SCHEMA).parquet(table).where(F.col("unit_bucket").isin(folders))
    if stations is not None:
        stored = stored.join(F.broadcast(stations), ["model", "station"], "left_semi")
    histories = possible_matches(stored, units, ["unit_id"]).join(units, "unit_id", "left_semi")
    return typed_rows(deal_out(histories.select(*IDENTITY), stored.count(), "unit_id"))


def upsert_batch(spark: SparkSession, batch: DataFrame, table: str, quarantine: str, batch_id: int) -> None:
    """Merge one micro-batch of raw rows into the log table and the quarantine."""
    tagged = rejection_reason(batch.select(*RAW_COLUMNS))
    bad = tagged.where(F.col("reason").isNotNull()).select("reason", *RAW_COLUMNS)
    bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")

    folders = ("dt", "unit_bucket")
    texts = batch.withColumns({text: F.col(text.removesuffix("_text")) for text in TEXTS})
    rows = accepted(typed_projection(texts, keep=TEXTS)).select(*IDENTITY, unit_bucket().alias("unit_bucket"))
    existing = _read_table(spark, table)
    if existing is not None:
        days = [r["dt"] for r in batch.select("dt").distinct().collect()]  # at most one per calendar day
        rows = not_among(rows, existing.where(F.col("dt").isin(days)), IDENTITY)
    rows = deal_out(rows, batch.count(), *folders).distinct()
    write_partitioned(rows.select(*TABLE_SCHEMA.names), table, mode="append", by=folders, open_files=0)


def raw_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw log files arriving in ``landing``, read with the fixed schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*RAW_COLUMNS)


def stream_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start ingesting files from ``landing`` into ``table``; with ``available_now`` it stops when caught up."""
    writer = (
        raw_file_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(lambda df, batch_id: upsert_batch(spark, df, table, quarantine, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def station_failure_counts(rows: DataFrame, retry_code: str = RETRY_CODE) -> DataFrame:
    """Attempts, failures and retest requests per (UTC hour, station)."""
    hour = F.timestamp_seconds(F.col("epoch_s") - F.pmod("epoch_s", F.lit(3600)))
    return rows.groupBy(hour.alias("hour"), "station").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("result") == "FAIL").alias("fails"),
        F.count_if(F.col("error_code") == retry_code).alias("retests"),
    )


def stream_station_failures(
    spark: SparkSession, table: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep hourly station counts over the ingested table as it grows.

    The streaming aggregation holds one state row per (hour, station), a number
    bounded by the time span times the station count, so late rows of any age
    still land in their own hour. Each trigger replaces ``output`` with the
    complete counts.
    """
    rows = spark.readStream.schema(TABLE_SCHEMA).parquet(table)
    counts = station_failure_counts(typed_rows(rows))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_late_upsert(
    spark: SparkSession,
    late_landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge late deliveries into the raw log table as they arrive; replays add nothing.

    Every merge reads the log's load dates it touches, so by default all files
    that have arrived are merged together.
    """
    reader = spark.readStream.schema(LATE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    late = reader.parquet(late_landing)
    writer = (
        late.writeStream.foreachBatch(lambda df, _: merge_late_into_table(spark, table, df))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
