"""Batch jobs: the report job and its variants.

Each job reads its inputs, runs the analysis and writes its outputs; all take
paths as arguments. Writes replace the folders of the same parameters, so a
job stopped part-way is finished by running it again with the same arguments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retestlens.operators.normalize import accepted, time_range, typed_projection, window_prefilter
from retestlens.operators.params import DEFAULT_END, DEFAULT_START, TOP_N
from retestlens.plans.pipeline import Analysis
from retestlens.sources.readers import read_raw_log
from retestlens.sources.schema import EVENT_COLUMNS, REPORT_COLUMNS
from retestlens.sources.sinks import CSV_OPTIONS, write_report_pair


def both_reports(raw: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, **params) -> DataFrame:
    """Retry and retest reports of one raw log, stacked with a ``grain`` column.

    Both reports are built from the retry-group aggregates, which are computed once.
    """
    a = Analysis(raw, start, end, **params)
    a.store_partials()
    return a.both_reports()


def report_job(
    spark: SparkSession,
    source: str,
    output_root: str,
    site: str = "north",
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    raw: DataFrame | None = None,
    top_n: int = TOP_N,
    load_dates: tuple[int, int] | None = None,
    stations: Sequence[str] | None = None,
) -> DataFrame:
    """Read the raw log, build both reports and write them as CSV folders under ``output_root``.

    ``site`` names the output folders. ``load_dates`` (first and last ``yyyyMMdd``)
    limits the load dates that are read; leave room for late rows. ``stations`` limits the
    analysis to those codes; without the volume station no model ranks and both reports
    are empty. Returns both reports stacked with ``grain``.
    """
    raw = raw if raw is not None else read_raw_log(spark, source)
    if load_dates is not None:
        raw = raw.where(F.col("dt").between(*load_dates))
    if stations is not None:
        raw = raw.where(F.col("station").isin(list(stations)))
    reports = both_reports(raw, start, end, top_n=top_n)
    retry = reports.where(F.col("grain") == "retry").select(*REPORT_COLUMNS)
    retest = reports.where(F.col("grain") == "retest").select(*REPORT_COLUMNS)
    write_report_pair(retry, retest, output_root, site, start, end)
    return reports


def report_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Defect items whose alarm counts differ between two runs of the report job, or that only one run has.

    The runs are stacked and grouped by item, which treats NULLs as equal. An
    item that a report repeats for several baselines has the same counts in each.
    """
    entry = ("grain", "model", "station", "test_name", "first_fail_item")
    counts = {"true": "true_alarm_episodes", "false": "false_alarm_episodes", "rate": "reproduction_rate"}
    runs = {"before": before, "after": after}
    stacked = None
    for name, reports in runs.items():
        rows = reports.select(*entry, *counts.values(), F.lit(name).alias("_run"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    both = stacked.groupBy(*entry).agg(
        *[F.max(F.when(F.col("_run") == run, F.col(c))).alias(f"{n}_{run}") for n, c in counts.items() for run in runs]
    )
    change = (
        F.when(F.col("true_before").isNull(), "added")
        .when(F.col("true_after").isNull(), "removed")
        .when((F.col("true_before") != F.col("true_after")) | (F.col("false_before") != F.col("false_after")), "changed")
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .na.fill(0, ["true_before", "true_after", "false_before", "false_after"])
        .select(*entry, "change", *[f"{n}_{run}" for n in counts for run in runs])
    )


def scoped_events(raw: DataFrame, line_info: DataFrame, windows: DataFrame) -> DataFrame:
    """Usable rows tagged with every window whose site owns their line and whose period holds them.

    The lookup tables are small and fixed and are broadcast; a row belongs
    to as many windows as cover it. NULL or unknown lines belong to no site.
    """
    span = windows.agg(F.min(F.unix_seconds("start_at")), F.max(F.unix_seconds("end_at"))).first()
    if None not in span:
        raw = raw.where(window_prefilter(*[f"{datetime.fromtimestamp(s, timezone.utc):%Y-%m-%d %H:%M:%S}" for s in span]))
    events = accepted(typed_projection(raw))
    lines = F.broadcast(line_info.select("line", "site"))
    w = F.broadcast(
        windows.select(
            "window_id",
            "site",
            F.unix_seconds("start_at").alias("_lo"),
            F.unix_seconds("end_at").alias("_hi"),
        )
    )
    return (
        events.join(lines, "line", "inner")
        .join(w, "site", "inner")
        .where(F.col("epoch_s").between(F.col("_lo"), F.col("_hi")))
        .select(*EVENT_COLUMNS, "window_id")
    )


def window_reports(raw: DataFrame, line_info: DataFrame, windows: DataFrame) -> DataFrame:
    """The retry report of every requested (site, period), computed in one pass with ``window_id`` as scope."""
    a = Analysis(
        raw,
        events=scoped_events(raw, line_info, windows),
        scope=("window_id",),
        top_n=windows.select("window_id", "top_n"),
    )
    return a.report("retry").select("window_id", *REPORT_COLUMNS)


def write_window_reports(report: DataFrame, windows: DataFrame, output_root: str) -> None:
    """Write one CSV folder per window, named by site, dates and window; other windows' folders stay as they are."""
    names = windows.select(
        "window_id",
        F.concat_ws(
            "_",
            F.lit("retry"),
            "site",
            F.date_format("start_at", "yyyy-MM-dd"),
            F.date_format("end_at", "yyyy-MM-dd"),
            F.col("window_id").cast("string"),
        ).alias("report"),
    )
    (
        report.join(F.broadcast(names), "window_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("report")
        .csv(output_root)
    )


def site_retest_reports(
    raw: DataFrame, line_info: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, top_n: int = TOP_N
) -> DataFrame:
    """The retest report of each factory site on its own rows, in one pass with ``site`` as scope."""
    events = accepted(typed_projection(raw.where(window_prefilter(start, end)))).join(F.broadcast(line_info.select("line", "site")), "line", "inner")
    events = time_range(events, start, end).select(*EVENT_COLUMNS, "site")
    a = Analysis(raw, events=events, scope=("site",), top_n=top_n)
    return a.report("retest").select("site", *REPORT_COLUMNS)


# Check SQL (DuckDB) for the job outputs: both reports stacked.
def _stacked(retry_sql: str, retest_sql: str) -> str:
    return f"SELECT 'retry' AS grain, * FROM ({retry_sql})\nUNION ALL\nSELECT 'retest' AS grain, * FROM ({retest_sql})"


def _over_merged_log(sql: str) -> str:
    from retestlens.sources.late import MERGED_LOG_CTE

    assert sql.startswith("WITH ")
    return "WITH " + MERGED_LOG_CTE + "," + sql[len("WITH "):].replace("FROM inspection_log", "FROM merged_log")


def _report_sqls():
    from retestlens.operators.reports import RETEST_REPORT_SQL, RETRY_REPORT_SQL

    return RETRY_REPORT_SQL, RETEST_REPORT_SQL


REPORT_JOB_SQL = _stacked(*_report_sqls())
LATE_RERUN_REPORTS_SQL = _stacked(*[_over_merged_log(s) for s in _report_sqls()])
PERIOD_REPORT_JOB_SQL = REPORT_JOB_SQL.replace(
    "FROM inspection_log", "FROM (SELECT * FROM inspection_log WHERE dt BETWEEN 20250705 AND 20250810)"
)
_ENTRY = "grain, model, station, test_name, first_fail_item"
_COUNTS = "true_alarm_episodes AS t, false_alarm_episodes AS f, reproduction_rate AS r"
REPORT_REVISIONS_SQL = f"""WITH b AS (SELECT DISTINCT {_ENTRY}, {_COUNTS} FROM ({REPORT_JOB_SQL})),
a AS (SELECT DISTINCT {_ENTRY}, {_COUNTS} FROM ({LATE_RERUN_REPORTS_SQL}))
SELECT coalesce(a.grain, b.grain) AS grain, coalesce(a.model, b.model) AS model, coalesce(a.station, b.station) AS station,
       coalesce(a.test_name, b.test_name) AS test_name, coalesce(a.first_fail_item, b.first_fail_item) AS first_fail_item,
       CASE WHEN b.grain IS NULL THEN 'added' WHEN a.grain IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(b.t, 0) AS true_before, coalesce(a.t, 0) AS true_after,
       coalesce(b.f, 0) AS false_before, coalesce(a.f, 0) AS false_after, b.r AS rate_before, a.r AS rate_after
FROM b FULL JOIN a ON a.grain = b.grain AND a.model IS NOT DISTINCT FROM b.model AND a.station = b.station
  AND a.test_name IS NOT DISTINCT FROM b.test_name AND a.first_fail_item = b.first_fail_item
WHERE a.grain IS NULL OR b.grain IS NULL OR a.t <> b.t OR a.f <> b.f"""
