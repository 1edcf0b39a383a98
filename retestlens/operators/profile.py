"""One pass over the log that sizes everything the plan needs to know up front.

Before the heavy segmentation runs, the analysis needs two small facts about
the log: attempts and retest requests per (model, station), which choose the
models and stations, and which units are hot. Both come from a single scan:
every row is tagged twice - once by (model, station), once by unit - and one
aggregation, combined map-side, counts both. Only the units above the absolute
hot floor come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retestlens.operators.params import RETRY_CODE
from retestlens.operators.segments import HOT_UNIT_ROWS
from retestlens.sources.lineage import cut_lineage


def tagged_counts(
    events: DataFrame, retry_code: str = RETRY_CODE, hot_unit_rows: int = HOT_UNIT_ROWS, scope: Sequence[str] = ()
) -> DataFrame:
    """Rows per (model, station) with retest counts, plus units with more than ``hot_unit_rows`` rows.

    Scope columns are kept on the station rows; unit rows count a unit over all scopes.
    """
    by_station = F.struct(
        F.lit(0).alias("kind"),
        *[F.col(c) for c in scope],
        F.col("model"),
        F.col("station"),
        F.lit(None).cast("string").alias("unit_id"),
    )
    by_unit = F.struct(
        F.lit(1).alias("kind"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in scope],
        F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("string").alias("station"),
        F.col("unit_id"),
    )
    tagged = events.select(
        F.explode(F.array(by_station, by_unit)).alias("_t"),
        (F.col("error_code") == retry_code).alias("_retest"),
    ).select("_t.*", "_retest")
    agg = tagged.groupBy("kind", *scope, "model", "station", "unit_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("_retest").alias("retests"),
    )
    return agg.where((F.col("kind") == 0) | (F.col("attempts") > hot_unit_rows))


@dataclass
class LogProfile:
    activity: DataFrame
    hot_units: list[str]


def profile_log(
    events: DataFrame,
    retry_code: str = RETRY_CODE,
    hot_unit_rows: int = HOT_UNIT_ROWS,
    scope: Sequence[str] = (),
) -> LogProfile:
    """Station activity and the hot units, from one scan.

    A unit is hot above ``hot_unit_rows`` rows, so at most one row of the log in
    that many can name one. The counts are written to the shared checkpoint
    folder; only the hot units are fetched.
    """
    counts = cut_lineage(tagged_counts(events, retry_code, hot_unit_rows, scope))
    hot = [r["unit_id"] for r in counts.where("kind = 1").collect()]
    return LogProfile(counts.where("kind = 0").select(*scope, "model", "station", "attempts", "retests"), hot)
