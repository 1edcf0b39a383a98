"""Analyses for the people who run the line: defect items, failing fixtures, unit flow, and what retest skips would do.

Golden units and busy fixtures are logged without end, so no window here spans
a unit's or a fixture's whole history. Windows run within a day, and one
small row per day carries what crosses midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retestlens.functions.columns import fixture_id
from retestlens.operators.episodes import RETEST_KEY, alarm_class
from retestlens.operators.segments import ORDER
from retestlens.sources.matching import deal_out

DAY_SECONDS = 86_400
LONG_WAIT_SECONDS = 3600
TOP_BAND = 10

# The attempt order up to the columns that only tell copies of one attempt apart.
ATTEMPT_ORDER = ORDER[: ORDER.index("test_name") + 1]


def defect_item_pareto(events: DataFrame) -> DataFrame:
    """Single defect items per station, ranked by the units they fail, with running shares.

    A log value may list several items separated by ';'. A row counts once for
    each different item that it names; empty parts are no items.
    """
    items = F.array_distinct(F.filter(F.split("fail_item", ";"), lambda part: part != ""))
    named = events.where(F.col("result") == "FAIL").select("station", "model", "unit_id", F.explode(items).alias("item"))
    per_item = (
        named.groupBy("station", "item", "model", "unit_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("station", "item")
        .agg(F.sum("_rows").alias("failures"), F.count(F.lit(1)).alias("units"))
    )
    ranked = Window.partitionBy("station").orderBy(F.desc("units"), F.asc("item"))
    total = F.sum("units").over(Window.partitionBy("station"))
    so_far = F.sum("units").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_item.select(
        "station",
        "item",
        F.row_number().over(ranked).alias("rank"),
        "failures",
        "units",
        (F.col("units") / total).alias("share"),
        (so_far / total).alias("cumulative_share"),
    )


def fixture_failure_streaks(events: DataFrame, min_units: int = 3) -> DataFrame:
    """Unbroken runs of failures on one fixture that hit at least ``min_units`` different units.

    Failures belong to one streak if equally many other results came before
    them on the fixture. That number is counted within each day and added to
    the days before.
    """
    fixture = ("station", "fixture")
    rows = events.where(F.col("station").isNotNull() & F.col("reader_ip").isNotNull() & F.col("jig").isNotNull()).select(
        "station",
        fixture_id().alias("fixture"),
        F.floor(F.col("epoch_s") / DAY_SECONDS).alias("_day"),
        "epoch_s",
        "unit_id",
        "result",
    )
    in_day = (
        Window.partitionBy(*fixture, "_day")
        .orderBy("epoch_s", "unit_id", F.asc_nulls_first("result"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    failed = F.coalesce(F.col("result") == "FAIL", F.lit(False))
    counted = rows.withColumn("_ends", F.sum(F.when(failed, 0).otherwise(1)).over(in_day))
    earlier_days = Window.partitionBy(*fixture).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        counted.groupBy(*fixture, "_day")
        .agg(F.max("_ends").alias("_day_ends"))
        .select(*fixture, "_day", F.coalesce(F.sum("_day_ends").over(earlier_days), F.lit(0)).alias("_ends_before"))
    )
    return (
        counted.where(failed)
        .join(days, [*fixture, "_day"])
        .groupBy(*fixture, (F.col("_ends_before") + F.col("_ends")).alias("_streak"))
        .agg(
            F.timestamp_seconds(F.min("epoch_s")).alias("started_at"),
            F.timestamp_seconds(F.max("epoch_s")).alias("ended_at"),
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("unit_id").alias("units"),
        )
        .where(F.col("units") >= min_units)
        .drop("_streak")
    )


def station_flow(events: DataFrame) -> DataFrame:
    """Moves of units between stations per model, with the waits between leaving one and reaching the next.

    Neighbouring attempts are paired within each day; the last attempt of a
    day is paired with the first of the unit's next day from one row per day.
    """
    unit = ("model", "unit_id")
    rows = events.where(F.col("station").isNotNull()).select(
        *unit, F.floor(F.col("epoch_s") / DAY_SECONDS).alias("_day"), F.struct("epoch_s", "station").alias("_to")
    )
    within = deal_out(rows, rows.count(), *unit, "_day").withColumn("_from", F.lag("_to").over(Window.partitionBy(*unit, "_day").orderBy("_to")))
    days = rows.groupBy(*unit, "_day").agg(F.min("_to").alias("_to"), F.max("_to").alias("_last"))
    overnight = days.withColumn("_from", F.lag("_last").over(Window.partitionBy(*unit).orderBy("_day")))
    pairs = within.select(*unit, "_from", "_to").unionByName(overnight.select(*unit, "_from", "_to"))
    wait = F.col("_to.epoch_s") - F.col("_from.epoch_s")
    return (
        pairs.where(F.col("_from.station") != F.col("_to.station"))
        .select(*unit, F.col("_from.station").alias("from_station"), F.col("_to.station").alias("to_station"), wait.alias("_wait"))
        .groupBy("model", "from_station", "to_station")
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.count_distinct("unit_id").alias("units"),
            F.avg("_wait").alias("mean_wait_s"),
            F.count_if(F.col("_wait") > LONG_WAIT_SECONDS).alias("long_waits"),
        )
    )


def station_skip_savings(segmented: DataFrame, rules: DataFrame) -> DataFrame:
    """Test time that agreed retest skips would have saved per station, and the units they would have sent to repair.

    A rule covers failed station sessions by station, first defect item and
    model (every model if the rule names none); they would have ended after the
    first attempt. A session under several rules counts once.
    """
    sessions = segmented.groupBy(*RETEST_KEY).agg(
        F.min(F.struct(*ORDER, "model")).alias("_first"),
        F.min(F.struct(*ATTEMPT_ORDER, "duration"))["duration"].alias("_first_duration"),
        alarm_class(F.count("result"), F.count_if(F.col("result") == "PASS"), F.count_if(F.col("result") == "FAIL")).alias("alarm"),
        F.sum("duration").alias("_duration"),
    )
    s, r = sessions.where(F.col("alarm").isin("true", "false")).alias("s"), rules.alias("r")
    covers = (
        (F.col("s.station") == F.col("r.station"))
        & (F.col("s._first.fail_item") == F.col("r.fail_item"))
        & (F.col("r.model").isNull() | (F.col("s._first.model") == F.col("r.model")))
    )
    saved = F.coalesce(F.col("_duration") - F.coalesce("_first_duration", F.lit(0.0)), F.lit(0.0))
    return (
        s.join(r, covers, "left_semi")
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("skipped_episodes"),
            F.sum(saved).alias("saved_seconds"),
            F.count_if(F.col("alarm") == "true").alias("defects_to_repair"),
            F.count_if(F.col("alarm") == "false").alias("good_units_to_repair"),
        )
    )


def reproduction_by_excess(retest_episodes: DataFrame, readings: DataFrame) -> DataFrame:
    """How often failures reproduce, by how far the first reading missed its limits.

    The miss is taken as a share of the width between the limits and put into
    bands of a tenth, the last one open. An attempt's worst reading counts.
    Readings without a value, without proper limits or within them are ignored.
    """
    value, low, high = (F.col(c).cast("decimal(20,0)") for c in ("value", "low_limit", "high_limit"))
    misses = (
        readings.where((F.col("high_limit") > F.col("low_limit")) & ~F.col("value").between(F.col("low_limit"), F.col("high_limit")))
        .withColumn("_miss", F.greatest(low - value, value - high))
        .withColumn("_width", high - low)
        .withColumn("_band", F.when(F.col("_miss") >= F.col("_width"), TOP_BAND).otherwise(F.floor(F.col("_miss") * 10 / F.col("_width"))))
    )
    share = F.col("_miss").cast("double") / F.col("_width").cast("double")
    worst = (
        misses.groupBy(F.col("measured_at").alias("first_at"), "unit_id", "station")
        .agg(F.min(F.struct((-share).alias("_order"), "item", F.col("_band").cast("int").alias("band"))).alias("_worst"))
        .select("first_at", "unit_id", "station", "_worst.item", "_worst.band")
    )
    true, false = F.col("true_alarms"), F.col("false_alarms")
    return (
        retest_episodes.where(F.col("alarm").isin("true", "false"))
        .select("first_at", "unit_id", "station", "alarm")
        .join(worst, ["first_at", "unit_id", "station"])
        .groupBy("station", "item", "band")
        .agg(F.count_if(F.col("alarm") == "true").alias("true_alarms"), F.count_if(F.col("alarm") == "false").alias("false_alarms"))
        .withColumn("reproduction_rate", true / (true + false))
    )


# Check SQL (DuckDB) for these analyses.
def _events_sql(select: str) -> str:
    from retestlens.operators.normalize import NORMALIZED_EVENTS_CTE

    return "WITH " + NORMALIZED_EVENTS_CTE + "," + select


def _episodes_sql(select: str) -> str:
    from retestlens.operators.episodes import episode_sql

    return episode_sql(select)


DEFECT_ITEM_PARETO_SQL = _events_sql(
    """
named AS (
    SELECT station, model, unit_id, unnest(list_distinct(list_filter(string_split(fail_item, ';'), lambda x: x <> ''))) AS item
    FROM events WHERE result = 'FAIL'
),
items AS (
    SELECT station, item, count(*)::BIGINT AS failures,
           count(DISTINCT {'m': model, 'u': unit_id})::BIGINT AS units
    FROM named GROUP BY station, item
)
SELECT station, item, CAST(row_number() OVER w AS INTEGER) AS rank, failures, units,
       units / sum(units) OVER (PARTITION BY station) AS share,
       sum(units) OVER w / sum(units) OVER (PARTITION BY station) AS cumulative_share
FROM items WINDOW w AS (PARTITION BY station ORDER BY units DESC, item)"""
)

FIXTURE_FAILURE_STREAKS_SQL = _events_sql(
    """
numbered AS (
    SELECT station, reader_ip || '_' || jig AS fixture, inspected_at, unit_id, result,
           sum(CASE WHEN result = 'FAIL' THEN 0 ELSE 1 END) OVER (
               PARTITION BY station, reader_ip || '_' || jig
               ORDER BY inspected_at, unit_id, result NULLS FIRST ROWS UNBOUNDED PRECEDING) AS streak
    FROM events WHERE station IS NOT NULL AND reader_ip IS NOT NULL AND jig IS NOT NULL
)
SELECT station, fixture, min(inspected_at) AS started_at, max(inspected_at) AS ended_at,
       count(*)::BIGINT AS attempts, count(DISTINCT unit_id)::BIGINT AS units
FROM numbered WHERE result = 'FAIL'
GROUP BY station, fixture, streak HAVING count(DISTINCT unit_id) >= 3"""
)

STATION_FLOW_SQL = _events_sql(
    """
neighbours AS (
    SELECT model, unit_id, station AS to_station, lag(station) OVER w AS from_station, epoch_s - lag(epoch_s) OVER w AS wait
    FROM events WHERE station IS NOT NULL
    WINDOW w AS (PARTITION BY model, unit_id ORDER BY epoch_s, station)
)
SELECT model, from_station, to_station, count(*)::BIGINT AS moves, count(DISTINCT unit_id)::BIGINT AS units,
       avg(wait) AS mean_wait_s, count(*) FILTER (WHERE wait > 3600)::BIGINT AS long_waits
FROM neighbours WHERE from_station <> to_station GROUP BY model, from_station, to_station"""
)

STATION_SKIP_SAVINGS_SQL = _episodes_sql(
    """SELECT e.station, count(*)::BIGINT AS skipped_episodes, sum(e.duration - coalesce(f.duration, 0))::DOUBLE AS saved_seconds,
       count(*) FILTER (WHERE alarm = 'true')::BIGINT AS defects_to_repair,
       count(*) FILTER (WHERE alarm = 'false')::BIGINT AS good_units_to_repair
FROM retest_episodes e
JOIN (SELECT unit_id, station, session_id, duration,
             row_number() OVER (PARTITION BY unit_id, station, session_id
                 ORDER BY epoch_s, step, station, result NULLS FIRST, error_code NULLS FIRST, fail_item NULLS FIRST,
                          test_name NULLS FIRST, duration NULLS FIRST) AS attempt
      FROM retry_groups) f
  ON f.unit_id = e.unit_id AND f.station = e.station AND f.session_id = e.session_id AND f.attempt = 1
WHERE alarm IN ('true', 'false')
  AND EXISTS (SELECT 1 FROM skip_rules r WHERE r.station = e.station AND r.fail_item = e.first_fail_item
              AND (r.model IS NULL OR r.model = e.model))
GROUP BY e.station"""
)

REPRODUCTION_BY_EXCESS_SQL = _episodes_sql(
    """SELECT station, item, band, count(*) FILTER (WHERE alarm = 'true')::BIGINT AS true_alarms,
       count(*) FILTER (WHERE alarm = 'false')::BIGINT AS false_alarms,
       count(*) FILTER (WHERE alarm = 'true') / count(*) AS reproduction_rate
FROM (
    SELECT e.station, e.alarm, r.item, CAST(least(10, 10 * miss // width) AS INTEGER) AS band,
           row_number() OVER (PARTITION BY e.unit_id, e.station, e.session_id
                              ORDER BY miss / width DESC, r.item NULLS FIRST) AS place
    FROM retest_episodes e
    JOIN (SELECT *, greatest(low_limit - value, value - high_limit) AS miss, high_limit - low_limit AS width
          FROM readings WHERE high_limit > low_limit AND (value < low_limit OR value > high_limit)) r
      ON CAST(r.measured_at AS TIMESTAMP) = e.first_at AND r.unit_id = e.unit_id AND r.station = e.station
    WHERE e.alarm IN ('true', 'false')
) WHERE place = 1 GROUP BY station, item, band"""
)
