"""Checks on the raw log and the segmented history, for people who run the analysis.

They answer "is the feed healthy?" and "why does the report look like this?":
defects per load date, re-delivered rows, late partitions, unknown codes,
serials shared between models, test-name changes, golden units, and the
segmented histories behind a report row. All are aggregations or filters that
Spark combines map-side; the only arrays built are bounded by the number of
models, fixtures or codes, except the per-visit error history, whose length
is the visit's own attempt count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retestlens.functions.columns import is_blank, parse_duration, parse_time, utc_date, utc_date_int
from retestlens.operators.segments import VISIT
from retestlens.sources.lineage import cut_lineage
from retestlens.sources.schema import RAW_COLUMNS, SEGMENT_COLUMNS


def station_volume(events: DataFrame, top: DataFrame) -> DataFrame:
    """Attempts per (model, test name, station) of the top models, busiest first within a model."""
    return (
        events.join(F.broadcast(top.select("model")), "model", "left_semi")
        .groupBy("model", "test_name", "station")
        .agg(F.count(F.lit(1)).alias("attempts"))
        .orderBy(F.asc_nulls_first("model"), F.desc("attempts"))
    )


def error_code_list(events: DataFrame) -> DataFrame:
    """Distinct error codes as written (NULL, '' and 'null' apart) with their row counts."""
    return events.groupBy("error_code").agg(F.count(F.lit(1)).alias("rows"))


def quality_profile(raw: DataFrame) -> DataFrame:
    """Feed defects per load date; a row may count under several headings."""
    ts = parse_time("inspected_at")
    upper = F.upper("result")
    return raw.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNull()).alias("bad_time"),
        F.count_if(is_blank("unit_id")).alias("blank_unit"),
        F.count_if(parse_duration("duration").isNull()).alias("bad_duration"),
        F.count_if(F.coalesce(~upper.isin("PASS", "FAIL"), F.lit(True))).alias("odd_result"),
        F.count_if(F.coalesce(utc_date_int(ts) != F.col("dt"), F.lit(False))).alias("late_loaded"),
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies.

    Grouping on all 13 columns is combined map-side, so even one row copied a
    billion times reaches the reducer as one partial count per task.
    """
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_loaded_rows(raw: DataFrame) -> DataFrame:
    """Rows whose load date differs from the UTC date they were inspected, with the delay in days."""
    ts = parse_time("inspected_at")
    day = utc_date_int(ts)
    load_day = F.to_date(F.col("dt").cast("string"), "yyyyMMdd")
    return raw.where(ts.isNotNull() & (day != F.col("dt"))).select(
        *RAW_COLUMNS,
        day.alias("inspected_on"),
        F.datediff(load_day, utc_date(ts)).alias("days_late"),
    )


def unknown_codes(raw: DataFrame, line_info: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Line codes missing from line_info and error codes missing from error_code_info.

    Values are counted first, so the anti-joins compare one row per value
    against the lookup tables, which are small and fixed and are broadcast.
    """
    lines = (
        raw.where(F.col("line").isNotNull())
        .groupBy(F.col("line").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(F.broadcast(line_info.select(F.col("line").alias("value"))), "value", "left_anti")
        .select(F.lit("line").alias("kind"), "value", "rows")
    )
    codes = (
        raw.where(~is_blank("error_code"))
        .groupBy(F.col("error_code").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(F.broadcast(error_codes.select(F.col("error_code").alias("value"))), "value", "left_anti")
        .select(F.lit("error_code").alias("kind"), "value", "rows")
    )
    return lines.unionByName(codes)


def shared_unit_ids(events: DataFrame) -> DataFrame:
    """Serials logged under two or more models; the model list is bounded by the model count."""
    return (
        events.where(F.col("model").isNotNull())
        .groupBy("unit_id")
        .agg(F.array_sort(F.collect_set("model")).alias("models"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("models") >= 2)
    )


def test_name_changes(events: DataFrame) -> DataFrame:
    """Test names of every (model, station) that has two or more distinct names, with when each was seen."""
    names = events.groupBy("model", "station", "test_name").agg(
        F.min("inspected_at").alias("first_seen"),
        F.max("inspected_at").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    w = Window.partitionBy("model", "station")
    return (
        names.withColumn("_names", F.count("test_name").over(w))
        .where(F.col("_names") >= 2)
        .select("model", "station", "test_name", "first_seen", "last_seen", "rows")
    )


def golden_unit_activity(events: DataFrame, threshold: int = 50) -> DataFrame:
    """Units with more than ``threshold`` rows, their stations, days and share of the whole log."""
    total = events.agg(F.count(F.lit(1)).alias("_total"))
    per_unit = events.groupBy("model", "unit_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station").alias("stations"),
        F.count_distinct(utc_date("inspected_at")).alias("days"),
    )
    return (
        per_unit.where(F.col("rows") > threshold)
        .crossJoin(F.broadcast(total))
        .select(
            "model",
            "unit_id",
            "rows",
            "stations",
            "days",
            (F.col("rows") / F.col("_total")).alias("share"),
        )
    )


def error_history(segmented: DataFrame) -> DataFrame:
    """The non-NULL error codes of each station visit, in time order.

    Within a visit, time, result and code settle the order of the codes, so
    only these are gathered, and only for attempts that have a code.
    """
    coded = F.when(F.col("error_code").isNotNull(), F.struct("epoch_s", "result", "error_code"))
    return segmented.groupBy(*VISIT).agg(
        F.transform(F.array_sort(F.collect_list(coded)), lambda e: e["error_code"]).alias("error_codes")
    )


def _units_where(segmented: DataFrame, condition) -> DataFrame:
    """Histories of units with a row that meets ``condition``; the log is segmented once, into the checkpoint folder."""
    rows = cut_lineage(segmented.select(*SEGMENT_COLUMNS))
    units = rows.where(condition).select("model", "unit_id").distinct()
    return rows.join(units, ["model", "unit_id"], "left_semi").select(*SEGMENT_COLUMNS)


def units_with_retest(segmented: DataFrame) -> DataFrame:
    """Whole segmented histories of units that have a second retest session."""
    return _units_where(segmented, F.col("session_id") == 1)


def units_with_repeat(segmented: DataFrame) -> DataFrame:
    """Whole segmented histories of units that retried or were retested."""
    return _units_where(segmented, (F.col("retry_id") == 1) | (F.col("session_id") == 1))


def audit_trail(segmented: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` segmented rows by model, unit and time: a per-task top-n, merged once."""
    return (
        segmented.select(*SEGMENT_COLUMNS)
        .orderBy(F.asc_nulls_first("model"), F.asc_nulls_first("unit_id"), F.asc_nulls_first("inspected_at"))
        .limit(n)
    )


# Check SQL (DuckDB) for the diagnostics.
def _events_sql(select: str) -> str:
    from retestlens.operators.normalize import NORMALIZED_EVENTS_CTE
    from retestlens.operators.route import ROUTE_CTES

    return "WITH " + NORMALIZED_EVENTS_CTE + "," + ROUTE_CTES + "\n" + select


def _segments_sql(select: str) -> str:
    from retestlens.operators.segments import _segment_sql

    return _segment_sql(select)


_RAW_TS_SQL = "CASE WHEN regexp_full_match(inspected_at, '[0-9]{14}') THEN try_strptime(inspected_at, '%Y%m%d%H%M%S') END"
_RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)

STATION_VOLUME_SQL = _events_sql(
    """SELECT model, test_name, station, count(*)::BIGINT AS attempts FROM events
WHERE model IN (SELECT model FROM top_models WHERE model IS NOT NULL)
GROUP BY model, test_name, station"""
)
ERROR_CODE_LIST_SQL = _events_sql("SELECT error_code, count(*)::BIGINT AS rows FROM events GROUP BY error_code")
QUALITY_PROFILE_SQL = f"""SELECT dt, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS bad_time,
       count(*) FILTER (WHERE unit_id IS NULL OR unit_id IN ('', 'null'))::BIGINT AS blank_unit,
       count(*) FILTER (WHERE TRY_CAST(duration AS DOUBLE) IS NULL)::BIGINT AS bad_duration,
       count(*) FILTER (WHERE result IS NULL OR upper(result) NOT IN ('PASS', 'FAIL'))::BIGINT AS odd_result,
       count(*) FILTER (WHERE CAST(strftime(ts, '%Y%m%d') AS INTEGER) <> dt)::BIGINT AS late_loaded
FROM (SELECT *, {_RAW_TS_SQL} AS ts FROM inspection_log)
GROUP BY dt"""
DUPLICATE_ROWS_SQL = f"""SELECT {_RAW_COLUMNS_SQL}, count(*)::BIGINT AS copies FROM inspection_log
GROUP BY {_RAW_COLUMNS_SQL} HAVING count(*) > 1"""
LATE_LOADED_ROWS_SQL = f"""SELECT {_RAW_COLUMNS_SQL},
       CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS inspected_on,
       CAST(date_diff('day', CAST(ts AS DATE), CAST(strptime(CAST(dt AS VARCHAR), '%Y%m%d') AS DATE)) AS INTEGER) AS days_late
FROM (SELECT *, {_RAW_TS_SQL} AS ts FROM inspection_log)
WHERE ts IS NOT NULL AND CAST(strftime(ts, '%Y%m%d') AS INTEGER) <> dt"""
UNKNOWN_CODES_SQL = """SELECT 'line' AS kind, line AS value, count(*)::BIGINT AS rows FROM inspection_log
WHERE line IS NOT NULL AND line NOT IN (SELECT line FROM line_info) GROUP BY line
UNION ALL
SELECT 'error_code', error_code, count(*)::BIGINT FROM inspection_log
WHERE NOT (error_code IS NULL OR error_code IN ('', 'null'))
  AND error_code NOT IN (SELECT error_code FROM error_code_info) GROUP BY error_code"""
SHARED_UNIT_IDS_SQL = _events_sql(
    """SELECT unit_id, list_sort(list(DISTINCT model)) AS models, count(*)::BIGINT AS rows
FROM events WHERE model IS NOT NULL GROUP BY unit_id HAVING count(DISTINCT model) >= 2"""
)
TEST_NAME_CHANGES_SQL = _events_sql(
    """SELECT e.model, e.station, e.test_name, min(e.inspected_at) AS first_seen, max(e.inspected_at) AS last_seen,
       count(*)::BIGINT AS rows
FROM events e
JOIN (SELECT model, station FROM events GROUP BY model, station HAVING count(DISTINCT test_name) >= 2) k
  ON e.model IS NOT DISTINCT FROM k.model AND e.station IS NOT DISTINCT FROM k.station
GROUP BY e.model, e.station, e.test_name"""
)
GOLDEN_UNIT_ACTIVITY_SQL = _events_sql(
    """SELECT model, unit_id, count(*)::BIGINT AS rows, count(DISTINCT station)::BIGINT AS stations,
       count(DISTINCT CAST(inspected_at AS DATE))::BIGINT AS days,
       count(*) / (SELECT count(*) FROM events) AS share
FROM events GROUP BY model, unit_id HAVING count(*) > 50"""
)
ERROR_HISTORY_SQL = _segments_sql(
    """SELECT model, unit_id, step, station, session_id,
       coalesce(list(error_code ORDER BY inspected_at, step NULLS FIRST, station NULLS FIRST, result NULLS FIRST,
                     error_code NULLS FIRST, fail_item NULLS FIRST, test_name NULLS FIRST, reader_ip NULLS FIRST,
                     jig NULLS FIRST, line NULLS FIRST, duration NULLS FIRST, dt NULLS FIRST)
                FILTER (WHERE error_code IS NOT NULL), []::VARCHAR[]) AS error_codes
FROM retry_groups GROUP BY model, unit_id, step, station, session_id"""
)
_SEGMENT_COLUMNS_SQL = ", ".join(f"s.{c}" for c in SEGMENT_COLUMNS)
UNITS_WITH_RETEST_SQL = _segments_sql(
    f"""SELECT {_SEGMENT_COLUMNS_SQL} FROM segment_attempts s
WHERE EXISTS (SELECT 1 FROM segment_attempts t WHERE t.model = s.model AND t.unit_id = s.unit_id AND t.session_id = 1)"""
)
UNITS_WITH_REPEAT_SQL = _segments_sql(
    f"""SELECT {_SEGMENT_COLUMNS_SQL} FROM segment_attempts s
WHERE EXISTS (SELECT 1 FROM segment_attempts t WHERE t.model = s.model AND t.unit_id = s.unit_id
              AND (t.session_id = 1 OR t.retry_id = 1))"""
)
