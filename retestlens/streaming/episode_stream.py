"""Continuous classification of retry episodes as attempts arrive.

Each micro-batch is first merged into the keyed log table (see
``log_stream``). The units it touched are then re-segmented from their whole
stored history with the batch operators and a fixed route, and their retry
episodes are written as a new version. A unit's current episodes are those of
its newest version, so a late attempt that splits or merges a retry group
replaces that unit's earlier answer, while untouched units are never
recomputed. Replaying a batch rewrites the same version folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retestlens.operators.normalize import time_range
from retestlens.plans.pipeline import Analysis
from retestlens.sources.ingest import rejection_reason
from retestlens.streaming.log_stream import raw_file_stream, read_histories, upsert_batch


def reclassify_touched_units(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    route: DataFrame,
    episodes_out: str,
    batch_id: int,
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Re-segment the units present in ``batch`` from the log table and store their episodes as version ``batch_id``.

    A unit's whole stored history on the route is read, or the part between ``start`` and
    ``end`` if both are given. The touched units are stored beside the episodes,
    so a unit that is left without any replaces its earlier ones too.
    """
    touched = rejection_reason(batch).where(F.col("reason").isNull()).select("unit_id").distinct()
    history = read_histories(spark, table, touched, route.select("model", "station").distinct())
    if start is not None and end is not None:
        history = time_range(history, start, end)
    root = episodes_out.rstrip("/")
    episodes = Analysis(None, events=history, route=route).episodes("retry")
    episodes.write.mode("overwrite").parquet(f"{root}/episodes/version={batch_id}")
    touched.write.mode("overwrite").parquet(f"{root}/units/version={batch_id}")


def stream_retry_episodes(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    episodes_out: str,
    route: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    start: str | None = None,
    end: str | None = None,
) -> StreamingQuery:
    """Ingest arriving files and keep every touched unit's retry episodes current."""

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, table, quarantine, batch_id)
        reclassify_touched_units(spark, batch, table, route, episodes_out, batch_id, start, end)

    writer = raw_file_stream(spark, landing).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_retry_episodes(spark: SparkSession, episodes_out: str) -> DataFrame:
    """Each unit's episodes from the newest version that touched it."""
    root = episodes_out.rstrip("/")
    newest = spark.read.parquet(f"{root}/units").groupBy("unit_id").agg(F.max("version").alias("version"))
    return spark.read.parquet(f"{root}/episodes").join(newest, ["unit_id", "version"], "left_semi").drop("version")
