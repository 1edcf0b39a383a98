"""Typing and filtering of the raw log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retestlens.functions.columns import epoch_seconds, is_blank, parse_duration, parse_time, utc_epoch
from retestlens.operators.params import DEFAULT_END, DEFAULT_START
from retestlens.sources.schema import EVENT_COLUMNS


def typed_projection(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project the 13 raw columns to the 14 typed event columns.

    ``inspected_at`` becomes a timestamp (NULL when it is not strict
    ``yyyyMMddHHmmss``), ``epoch_s`` the same instant in seconds, ``result`` is
    upper-cased without trimming and ``duration`` becomes a double. Columns in
    ``keep`` are carried along unchanged.

    The time text is parsed exactly once per row. The parsed seconds come out
    of a one-element ``explode``: a filter on them (the time window, the
    validity check) cannot be pushed below a generator, so it tests the parsed
    value instead of parsing the text a second time, and the timestamp is
    derived from the same seconds. Other columns pass through the generator
    and are still pruned at the scan.
    """
    parsed = raw.select("*", F.explode(F.array(epoch_seconds(parse_time("inspected_at")))).alias("epoch_s"))
    return parsed.select(
        "dt",
        F.timestamp_seconds("epoch_s").alias("inspected_at"),
        "epoch_s",
        "unit_id",
        "model",
        "line",
        "reader_ip",
        "jig",
        "test_name",
        F.upper("result").alias("result"),
        "fail_item",
        "station",
        "error_code",
        parse_duration("duration").alias("duration"),
        *keep,
    )


def accepted(typed: DataFrame) -> DataFrame:
    """Keep rows with a parsed time and a unit id that is not blank."""
    return typed.where(F.col("epoch_s").isNotNull() & ~is_blank("unit_id"))


def _compact(when) -> str:
    """``yyyyMMddHHmmss`` text of a ``yyyy-MM-dd HH:mm:ss`` text or a datetime."""
    if not isinstance(when, str):
        when = when.strftime("%Y-%m-%d %H:%M:%S")
    return when.replace("-", "").replace(" ", "").replace(":", "")


def window_prefilter(start: str, end: str) -> Column:
    """A cheap necessary condition on the raw text for an attempt to lie in [start, end].

    For 14-digit texts, text order is time order, so a string range excludes
    every row outside the window without parsing it, and Parquet can skip row
    groups by their min/max statistics. The exact test still follows on the
    parsed time.
    """
    c = F.col("inspected_at")
    return (F.length(c) == 14) & c.between(_compact(start), _compact(end))


def time_range(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Keep attempts between ``start`` and ``end`` (UTC), inclusive at both ends.

    The bounds are compared on epoch seconds, so the session time zone does not
    shift the window.
    """
    return events.where(F.col("epoch_s").between(utc_epoch(start), utc_epoch(end)))


def normalize(
    raw: DataFrame, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Type the raw log, drop blank units and unparseable times, keep the window.

    Repeated rows are kept, and columns in ``keep`` carried along. With ``start``
    and ``end`` both None no window is applied.
    """
    if start is None or end is None:
        return accepted(typed_projection(raw, keep)).select(*EVENT_COLUMNS, *keep)
    pre = raw.where(window_prefilter(start, end) & ~is_blank("unit_id"))
    return time_range(typed_projection(pre, keep), start, end).select(*EVENT_COLUMNS, *keep)


def row_count(raw: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row: raw rows loaded and rows left after normalisation.

    Both counts come from one scan: the normalisation predicate is evaluated as
    a conditional count instead of a second pass.
    """
    typed = typed_projection(raw)
    keep = (
        F.col("epoch_s").isNotNull()
        & ~is_blank("unit_id")
        & F.col("epoch_s").between(utc_epoch(start), utc_epoch(end))
    )
    return typed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(keep, F.lit(False))).alias("normalized_rows"),
    )


# Check SQL (DuckDB) for the typed, windowed log; tables are registered as views by name.
NORMALIZED_EVENTS_CTE = """
events AS (
    SELECT dt, ts AS inspected_at, CAST(epoch(ts) AS BIGINT) AS epoch_s, unit_id, model, line, reader_ip, jig,
           test_name, upper(result) AS result, fail_item, station, error_code,
           TRY_CAST(duration AS DOUBLE) AS duration
    FROM (
        SELECT *, CASE WHEN regexp_full_match(inspected_at, '[0-9]{14}')
                       THEN try_strptime(inspected_at, '%Y%m%d%H%M%S') END AS ts
        FROM inspection_log
    )
    WHERE ts IS NOT NULL
      AND NOT (unit_id IS NULL OR unit_id IN ('', 'null'))
      AND ts BETWEEN TIMESTAMP '2025-07-07 07:00:00' AND TIMESTAMP '2025-08-09 07:00:00'
)"""

NORMALIZE_LOG_SQL = "WITH " + NORMALIZED_EVENTS_CTE + "\nSELECT * FROM events"

ROW_COUNT_SQL = (
    "WITH "
    + NORMALIZED_EVENTS_CTE
    + """
SELECT (SELECT count(*) FROM inspection_log)::BIGINT AS raw_rows, (SELECT count(*) FROM events)::BIGINT AS normalized_rows"""
)
