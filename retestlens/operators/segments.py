"""Segmentation of each unit's history into retest sessions and retry groups.

A unit's attempts are ordered by time (ties broken by step and the route tie
break). A new *retest session* opens on a wait longer than ``gap_seconds``
without forward progress along the route. Within one station visit of a
session, a new *retry group* opens when the retest code follows an attempt
with a blank code.

Plan shape
----------
Ordinary units take one shuffle: the routed rows are hash-partitioned by
``unit_id``; the unit windows, the visit windows and every later grouping whose
key contains ``unit_id`` reuse that partitioning.

Hot units are split. They are measured first, with one aggregation whose
result is bounded and fetched to the driver. A unit holding more than
``hot_unit_rows`` rows (golden samples tested all day, every day) would put all
of its history in one task. Its rows are cut into time buckets of about
``hot_unit_rows`` rows each, by counts, so that a burst is cut as well; the windows run per bucket, and the values that
cross a bucket boundary - the previous attempt's step and time, the previous
error code in the visit, and the running counts of sessions and retry groups -
are carried from bucket to bucket through small per-bucket summaries. Buckets
are whole seconds wide, so attempts of the same second never straddle two
buckets. The hot-unit list has at most all rows / ``hot_unit_rows`` entries, so
broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retestlens.functions.columns import fixture_id, is_blank
from retestlens.operators.params import GAP_SECONDS, LINKED_STATIONS, RETRY_CODE
from retestlens.sources.lineage import cut_lineage
from retestlens.sources.matching import TASK_ROWS, deal_out
from retestlens.sources.schema import SEGMENT_COLUMNS

# Time order of a unit's attempts: the instant, then these columns ascending, NULLs first.
# The columns after test_name only make the order total for otherwise identical attempts.
ORDER_AFTER_TIME = (
    "step",
    "station",
    "result",
    "error_code",
    "fail_item",
    "test_name",
    "reader_ip",
    "jig",
    "line",
    "duration",
    "dt",
)
ORDER = ("epoch_s",) + ORDER_AFTER_TIME
VISIT = ("model", "unit_id", "step", "station", "session_id")

# Default skew limit: a unit is hot above the rows that a task should hold, however large the log.
HOT_UNIT_ROWS = TASK_ROWS


def routed_steps(
    events: DataFrame,
    route: DataFrame,
    linked_stations: Sequence[str] = LINKED_STATIONS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Attach the route position and step to every attempt on the route.

    Rows of other models or off-route stations drop out; a station that holds
    two positions yields a row for each. A linked station takes position - 1
    as its step. A route has one row per model and position, whatever the size
    of the log, and is broadcast.
    """
    r = route.select(*scope, "model", "station", F.col("position").cast("int").alias("position"))
    return events.join(F.broadcast(r), [*scope, "model", "station"], "inner").withColumn(
        "step", (F.col("position") - F.col("station").isin(list(linked_stations)).cast("int")).cast("int")
    )


def _order(prefix_cols: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_first(c) for c in prefix_cols]


def _session_pass(df: DataFrame, part: Sequence[str], gap_seconds: int) -> DataFrame:
    """Per-partition lag, wait and running session count (local to ``part``)."""
    w = Window.partitionBy(*part).orderBy(*_order(ORDER))
    w_time = Window.partitionBy(*part).orderBy("epoch_s")
    opens = (F.col("epoch_s") - F.col("_lag_epoch") > gap_seconds) & (
        F.coalesce(F.col("_lag_step"), F.lit(0)) >= F.col("step")
    )
    return (
        df.withColumn("_lag_step", F.lag("step").over(w))
        .withColumn("_lag_epoch", F.lag("epoch_s").over(w))
        .withColumn("_seq", F.row_number().over(w))
        .withColumn("_opens_session", F.when(opens, 1).otherwise(0))
        .withColumn("_session_local", F.sum("_opens_session").over(w_time))
    )


def _retry_pass(df: DataFrame, part: Sequence[str], retry_code: str) -> DataFrame:
    """Per-visit lag of the error code and running retry-group count (local to ``part``).

    Identical attempts are ordered as in the unit pass (``_seq``), so a copy
    that came second in its unit also comes second in its visit.
    """
    w = Window.partitionBy(*part).orderBy(*_order(ORDER), "_seq")
    w_time = Window.partitionBy(*part).orderBy("epoch_s")
    return (
        df.withColumn("_lag_err", F.lag("error_code").over(w))
        .withColumn("_visit_first", F.row_number().over(w) == 1)
        .withColumn(
            "_opens_retry",
            F.when(
                (F.col("error_code") == retry_code) & ~F.col("_visit_first") & is_blank("_lag_err"), 1
            ).otherwise(0),
        )
        .withColumn("_retry_local", F.sum("_opens_retry").over(w_time))
    )


def _first_last(cols: Sequence[str]):
    key = F.struct(*[F.col(c) for c in ORDER])
    return [F.min_by(F.struct(*cols), key).alias("_first"), F.max_by(F.struct(*cols), key).alias("_last")]


def _normal_units(rows: DataFrame, n_rows: int, gap_seconds: int, retry_code: str, scope: Sequence[str]) -> DataFrame:
    s = _session_pass(deal_out(rows, n_rows, *scope, "unit_id"), (*scope, "model", "unit_id"), gap_seconds).withColumn(
        "session_id", F.col("_session_local").cast("long")
    )
    r = _retry_pass(s, (*scope, *VISIT), retry_code)
    return r.select(
        "*",
        F.coalesce("_lag_step", F.lit(0)).cast("int").alias("unit_prev_step"),
        (F.col("epoch_s") - F.col("_lag_epoch")).alias("gap_s"),
        F.col("_opens_session").alias("opens_session"),
        F.when(~F.col("_visit_first"), F.col("step")).cast("int").alias("prev_step"),
        F.col("_lag_err").alias("prev_error_code"),
        F.col("_retry_local").cast("long").alias("retry_id"),
        F.col("_opens_retry").alias("opens_retry"),
    )


def _hot_units(rows: DataFrame, gap_seconds: int, retry_code: str, scope: Sequence[str]) -> DataFrame:
    """Segmentation of hot units in time buckets with carried boundary values."""
    unit_b = (*scope, "model", "unit_id", "_bucket")
    s = _session_pass(rows, unit_b, gap_seconds)

    # Carry across buckets of a unit: last attempt's step and time, session openings.
    sb = s.groupBy(*unit_b).agg(*_first_last(["epoch_s", "step"]), F.sum("_opens_session").alias("_local_opens"))
    wb = Window.partitionBy(*scope, "model", "unit_id").orderBy("_bucket")
    prev_last = F.lag("_last").over(wb)
    sb = (
        sb.withColumn("_prev_epoch", prev_last["epoch_s"])
        .withColumn("_prev_step", prev_last["step"])
        .withColumn(
            "_first_opens",
            F.when(
                (F.col("_first")["epoch_s"] - F.col("_prev_epoch") > gap_seconds)
                & (F.col("_prev_step") >= F.col("_first")["step"]),
                1,
            ).otherwise(0),
        )
        .withColumn(
            "_opens_before",
            F.coalesce(
                F.sum(F.col("_local_opens") + F.col("_first_opens")).over(
                    wb.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*unit_b, "_prev_epoch", "_prev_step", "_first_opens", "_opens_before")
    )
    bucket_first = F.col("_bucket_first")
    s = (
        s.join(sb, list(unit_b), "inner")
        .withColumn("_bucket_first", F.col("_lag_epoch").isNull())
        .withColumn("_lag_step", F.when(bucket_first, F.col("_prev_step")).otherwise(F.col("_lag_step")))
        .withColumn("_lag_epoch", F.when(bucket_first, F.col("_prev_epoch")).otherwise(F.col("_lag_epoch")))
        .withColumn(
            "_opens_session", F.when(bucket_first, F.col("_first_opens")).otherwise(F.col("_opens_session"))
        )
        .withColumn(
            "session_id",
            (F.col("_opens_before") + F.col("_first_opens") + F.col("_session_local")).cast("long"),
        )
        .drop("_prev_epoch", "_prev_step", "_first_opens", "_opens_before", "_bucket_first")
    )

    # Carry across buckets of a visit: last error code, whether the visit began earlier, retry openings.
    visit = (*scope, *VISIT)
    visit_b = visit + ("_bucket",)
    r = _retry_pass(s, visit_b, retry_code)
    vb = r.groupBy(*visit_b).agg(*_first_last(["error_code"]), F.sum("_opens_retry").alias("_local_opens"))
    wv = Window.partitionBy(*visit).orderBy("_bucket")
    vb = (
        vb.withColumn("_has_prev", F.lag("_bucket").over(wv).isNotNull())
        .withColumn("_prev_err", F.lag("_last").over(wv)["error_code"])
        .withColumn(
            "_first_opens",
            F.when(
                F.col("_has_prev") & (F.col("_first")["error_code"] == retry_code) & is_blank("_prev_err"), 1
            ).otherwise(0),
        )
        .withColumn(
            "_opens_before",
            F.coalesce(
                F.sum(F.col("_local_opens") + F.col("_first_opens")).over(
                    wv.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*visit_b, "_has_prev", "_prev_err", "_first_opens", "_opens_before")
    )
    # A visit's row is its first overall only if it is first in its bucket and no earlier bucket has the visit.
    r = r.join(vb, list(visit_b), "inner")
    local_first = F.col("_visit_first")
    visit_first = local_first & ~F.col("_has_prev")
    return r.select(
        *[c for c in r.columns],
        F.coalesce("_lag_step", F.lit(0)).cast("int").alias("unit_prev_step"),
        (F.col("epoch_s") - F.col("_lag_epoch")).alias("gap_s"),
        F.col("_opens_session").alias("opens_session"),
        F.when(~visit_first, F.col("step")).cast("int").alias("prev_step"),
        F.when(local_first, F.col("_prev_err")).otherwise(F.col("_lag_err")).alias("prev_error_code"),
        (F.col("_opens_before") + F.col("_first_opens") + F.col("_retry_local")).cast("long").alias("retry_id"),
        F.when(local_first, F.col("_first_opens")).otherwise(F.col("_opens_retry")).alias("opens_retry"),
    )


def measure_units(rows: DataFrame, hot_unit_rows: int = HOT_UNIT_ROWS, scope: Sequence[str] = ()) -> tuple[int, list[str]]:
    """The number of rows, and the units with more than ``hot_unit_rows`` of them in one scope.

    There are at most as many such units as the log has multiples of that number of rows.
    """
    per_unit = rows.groupBy(*scope, "unit_id").agg(F.count(F.lit(1)).alias("_rows"))
    hot = F.collect_set(F.when(F.col("_rows") > hot_unit_rows, F.col("unit_id")))
    n_rows, units = per_unit.agg(F.coalesce(F.sum("_rows"), F.lit(0)), hot).first()
    return n_rows, units


def time_buckets(rows: DataFrame, bucket_rows: int) -> DataFrame:
    """The number ``_bucket`` of each second of each unit: how often ``bucket_rows`` rows came before it.

    A bucket takes no more than that many rows and those of its last second.
    Rows are counted per second, then summed within each hour and over the
    hours, so no step orders more than an hour's seconds or a unit's hours.
    """
    hour = F.floor(F.col("epoch_s") / 3600).alias("_hour")
    seconds = rows.groupBy("unit_id", hour, "epoch_s").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = lambda *part: Window.partitionBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda window: F.coalesce(F.sum("_rows").over(window), F.lit(0))
    hours = seconds.groupBy("unit_id", "_hour").agg(F.sum("_rows").alias("_rows"))
    hours = hours.select("unit_id", "_hour", before(earlier("unit_id").orderBy("_hour")).alias("_earlier_hours"))
    place = before(earlier("unit_id", "_hour").orderBy("epoch_s")).alias("_earlier_seconds")
    return (
        seconds.select("unit_id", "_hour", "epoch_s", place)
        .join(hours, ["unit_id", "_hour"])
        .select("unit_id", "epoch_s", F.floor((F.col("_earlier_hours") + F.col("_earlier_seconds")) / bucket_rows).alias("_bucket"))
    )


def segment_frame(
    routed: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    retry_code: str = RETRY_CODE,
    hot_units: list[str] | None = None,
    scope: Sequence[str] = (),
    hot_unit_rows: int = HOT_UNIT_ROWS,
    n_rows: int = 0,
) -> DataFrame:
    """All routed rows with sessions, retry groups and the intermediate values.

    ``hot_units`` lists units to segment in time buckets of ``hot_unit_rows``
    rows, and ``n_rows`` says about how many rows there are; by default both are
    measured with :func:`measure_units`. With no hot unit the plan is a single shuffle by ``unit_id``; rows of hot units are
    written to the shared checkpoint folder first.

    Output keeps the routed columns plus ``unit_prev_step``, ``gap_s``,
    ``opens_session``, ``session_id``, ``prev_step``, ``prev_error_code``,
    ``opens_retry``, ``retry_id`` and ``fixture``.
    """
    if hot_units is None:
        n_rows, hot_units = measure_units(routed, hot_unit_rows, scope)
    keep = list(routed.columns) + [
        "unit_prev_step",
        "gap_s",
        "opens_session",
        "session_id",
        "prev_step",
        "prev_error_code",
        "opens_retry",
        "retry_id",
    ]
    if not hot_units:
        out = _normal_units(routed, n_rows, gap_seconds, retry_code, scope).select(*keep)
    else:
        hot = routed.sparkSession.createDataFrame([(unit,) for unit in hot_units], "unit_id string")
        normal = _normal_units(
            routed.join(F.broadcast(hot), "unit_id", "left_anti"), n_rows, gap_seconds, retry_code, scope
        )
        # Their rows come from the checkpoint, not the log again, when they are counted, bucketed and met by bucket summaries.
        own = cut_lineage(routed.join(F.broadcast(hot), "unit_id", "left_semi"))
        hot_rows = cut_lineage(own.join(time_buckets(own, hot_unit_rows), ["unit_id", "epoch_s"]))
        heavy = _hot_units(deal_out(hot_rows, hot_rows.count(), *scope, "unit_id", "_bucket"), gap_seconds, retry_code, scope)
        out = normal.select(*keep).unionByName(heavy.select(*keep))
    return out.withColumn("fixture", fixture_id("reader_ip", "jig"))


def segment_attempts(segmented: DataFrame) -> DataFrame:
    """Project a segmented frame to the 15 columns both reports read."""
    return segmented.select(*SEGMENT_COLUMNS)


def attempt_gaps(segmented: DataFrame) -> DataFrame:
    """Each routed attempt with the unit's previous step (0 first) and the wait in seconds."""
    return segmented.select(
        "inspected_at",
        "unit_id",
        "model",
        "station",
        "step",
        F.col("unit_prev_step").alias("prev_step"),
        "gap_s",
    )


def retest_sessions(segmented: DataFrame) -> DataFrame:
    """Each routed attempt with its retest session."""
    return segmented.select("inspected_at", "unit_id", "model", "station", "step", "session_id")


def retry_groups(segmented: DataFrame) -> DataFrame:
    """Each routed attempt with the previous error code of its visit and its retry group."""
    return segmented.select(
        "inspected_at", "unit_id", "model", "station", "session_id", "prev_error_code", "error_code", "retry_id"
    )


# Check SQL (DuckDB) for segmentation, written with windows over whole units; extends the route CTEs.
_ORDER_SQL = "inspected_at, " + ", ".join(f"{c} NULLS FIRST" for c in ORDER_AFTER_TIME)
SEGMENT_CTES = f"""
routed_steps AS (
    SELECT e.*, r.position,
           CAST(r.position - CASE WHEN e.station IN ('TOP31', 'TOP51') THEN 1 ELSE 0 END AS INTEGER) AS step
    FROM events e JOIN infer_route r ON e.model = r.model AND e.station = r.station
),
attempt_gaps AS (
    SELECT *,
           CAST(coalesce(lag(step) OVER unit_w, 0) AS INTEGER) AS unit_prev_step,
           epoch_s - lag(epoch_s) OVER unit_w AS gap_s,
           row_number() OVER unit_w AS unit_row
    FROM routed_steps
    WINDOW unit_w AS (PARTITION BY model, unit_id ORDER BY {_ORDER_SQL})
),
retest_sessions AS (
    SELECT *,
           CAST(sum(CASE WHEN gap_s > 3600 AND unit_prev_step >= step THEN 1 ELSE 0 END)
                OVER (PARTITION BY model, unit_id ORDER BY epoch_s RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS BIGINT) AS session_id
    FROM attempt_gaps
),
visit_rows AS (
    SELECT *,
           lag(error_code) OVER visit_w AS prev_error_code,
           lag(step) OVER visit_w AS prev_step,
           row_number() OVER visit_w AS visit_row
    FROM retest_sessions
    WINDOW visit_w AS (PARTITION BY model, unit_id, step, station, session_id ORDER BY {_ORDER_SQL}, unit_row)
),
retry_groups AS (
    SELECT *,
           CAST(sum(CASE WHEN error_code = 'E034' AND visit_row > 1
                          AND (prev_error_code IS NULL OR prev_error_code IN ('', 'null')) THEN 1 ELSE 0 END)
                OVER (PARTITION BY model, unit_id, step, station, session_id ORDER BY epoch_s
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS retry_id
    FROM visit_rows
),
segment_attempts AS (
    SELECT inspected_at, unit_id, model, concat_ws('_', reader_ip, jig) AS fixture, station, test_name,
           CAST(prev_step AS INTEGER) AS prev_step, step, session_id, retry_id, result, prev_error_code,
           error_code, fail_item, duration, epoch_s, line
    FROM retry_groups
)"""


def _segment_sql(select: str) -> str:
    from retestlens.operators.normalize import NORMALIZED_EVENTS_CTE
    from retestlens.operators.route import ROUTE_CTES

    return "WITH " + NORMALIZED_EVENTS_CTE + "," + ROUTE_CTES + "," + SEGMENT_CTES + "\n" + select


ROUTED_STEPS_SQL = _segment_sql(
    "SELECT inspected_at, unit_id, model, station, result, error_code, position, step FROM routed_steps"
)
ATTEMPT_GAPS_SQL = _segment_sql(
    "SELECT inspected_at, unit_id, model, station, step, unit_prev_step AS prev_step, gap_s FROM attempt_gaps"
)
RETEST_SESSIONS_SQL = _segment_sql(
    "SELECT inspected_at, unit_id, model, station, step, session_id FROM retest_sessions"
)
RETRY_GROUPS_SQL = _segment_sql(
    "SELECT inspected_at, unit_id, model, station, session_id, prev_error_code, error_code, retry_id FROM retry_groups"
)
SEGMENT_ATTEMPTS_SQL = _segment_sql(
    "SELECT " + ", ".join(SEGMENT_COLUMNS) + " FROM segment_attempts"
)
