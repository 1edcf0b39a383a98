"""Alerts for failed units that are not seen again in time, while the log streams in.

Each micro-batch is merged into the keyed log table (see ``log_stream``). The
failures of the units it touched are then looked up again in their whole stored
history and written as a new version, together with the latest attempt time of
the batch. Alerts are read from the newest version of every unit and the latest
time of all: so an alert is raised as soon as other units move the clock on, a
late row withdraws it, and the unit's next attempt fills in its return. Replaying
a batch rewrites the same version, and the checkpoint says where to go on after
a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retestlens.operators.normalize import accepted, typed_projection
from retestlens.operators.tracking import departures
from retestlens.streaming.log_stream import raw_file_stream, read_histories, upsert_batch

OVERDUE_SECONDS = 86_400


def note_departures(spark: SparkSession, batch: DataFrame, table: str, alerts: str, batch_id: int, overdue_s: int = OVERDUE_SECONDS) -> None:
    """Store the long absences of the units present in ``batch``, and its latest attempt time, as version ``batch_id``."""
    rows, root = accepted(typed_projection(batch)), alerts.rstrip("/")
    units = rows.groupBy("unit_id").agg(F.max("epoch_s").alias("latest"))
    away = departures(read_histories(spark, table, units.select("unit_id")), overdue_s)
    away.write.mode("overwrite").parquet(f"{root}/departures/version={batch_id}")
    units.write.mode("overwrite").parquet(f"{root}/units/version={batch_id}")


def stream_overdue_units(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    alerts: str,
    checkpoint: str,
    overdue_s: int = OVERDUE_SECONDS,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest arriving files and keep the alerts of every touched unit current."""

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, table, quarantine, batch_id)
        note_departures(spark, batch, table, alerts, batch_id, overdue_s)

    writer = raw_file_stream(spark, landing, files_per_batch).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def overdue_units(spark: SparkSession, alerts: str, overdue_s: int = OVERDUE_SECONDS) -> DataFrame:
    """The alerts that stand: failures after which the unit was away for over ``overdue_s`` seconds up to the latest attempt of all."""
    root = alerts.rstrip("/")
    units = spark.read.parquet(f"{root}/units")
    newest = units.groupBy("unit_id").agg(F.max("version").alias("version"))
    clock = units.agg(F.max("latest")).first()[0]
    away = spark.read.parquet(f"{root}/departures").join(newest, ["unit_id", "version"], "left_semi")
    return away.where(F.lit(clock) - F.col("epoch_s") > overdue_s).select(
        "model", "unit_id", "station", F.timestamp_seconds("epoch_s").alias("failed_at"), F.timestamp_seconds("next").alias("returned_at")
    )
