"""Following single units: failures the log lacks, departures from the route, and what becomes of units that leave a station failed.

Golden units are logged without end, so windows over a unit's history run within
a day, and one small row per day carries what crosses midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retestlens.functions.columns import parse_time, utc_epoch
from retestlens.operators.params import DEFAULT_END
from retestlens.operators.segments import ORDER

DAY_SECONDS = 86_400
LONG_ABSENCE_SECONDS = 3600
HISTORY = ("model", "unit_id", "station")


def _day(seconds: Column) -> Column:
    return F.floor(seconds / DAY_SECONDS)


def unlogged_failures(log: DataFrame, late: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings of failed attempts that have no log row, each with the unit's last attempt that is known.

    ``log`` and ``late`` are raw. The last attempt is found by one pass over
    readings and attempts in time order, not by pairing them; only attempts of
    units with an unlogged reading enter it.
    """
    attempts, delivered = (
        raw.select("unit_id", "station", parse_time("inspected_at").alias("measured_at"), F.upper("result").alias("result")).where("measured_at is not null")
        for raw in (log, late)
    )
    place = ["measured_at", "unit_id", "station"]
    missing = (
        readings.where(F.col("unit_id").isNotNull() & F.col("station").isNotNull())
        .select(*place, "item")
        .distinct()
        .join(attempts, place, "left_anti")
        .join(delivered.select(*place).distinct().withColumn("delivered_late", F.lit(True)), place, "left")
    )
    last = F.max(F.struct(F.col("measured_at").alias("at"), "station", "result")).alias("_last")
    known = (
        attempts.join(missing.select("unit_id").distinct(), "unit_id", "left_semi")
        .groupBy("unit_id", "measured_at")
        .agg(last)
        .select("unit_id", "measured_at", F.lit(None).alias("_reading"), "_last")
    )
    wanted = missing.select("unit_id", "measured_at", F.struct("station", "item", "delivered_late").alias("_reading"), F.lit(None).alias("_last"))
    both = wanted.unionByName(known).withColumn("_day", _day(F.unix_seconds("measured_at")))
    # A reading comes before attempts of its own second, which are not earlier.
    so_far = Window.partitionBy("unit_id", "_day").orderBy("measured_at", F.col("_reading").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier_days = Window.partitionBy("unit_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("unit_id", "_day").agg(F.max("_last").alias("_last")).select("unit_id", "_day", F.max("_last").over(earlier_days).alias("_before"))
    found = both.withColumn("_last", F.max("_last").over(so_far)).where("_reading is not null").join(days, ["unit_id", "_day"])
    return found.withColumn("_last", F.coalesce("_last", "_before")).select(
        "measured_at",
        "unit_id",
        "_reading.station",
        "_reading.item",
        F.coalesce("_reading.delivered_late", F.lit(False)).alias("delivered_late"),
        F.col("_last.at").alias("last_at"),
        F.col("_last.station").alias("last_station"),
        F.col("_last.result").alias("last_result"),
        F.floor((F.unix_micros("measured_at") - F.unix_micros("_last.at")) / 1_000_000).alias("wait_s"),
    )


def _visits(stations: str | Column) -> Column:
    """An array of stations without those that equal the one before them."""
    stations = F.col(stations) if isinstance(stations, str) else stations
    return F.filter(stations, lambda s, k: (k == 0) | (s != F.get(stations, F.greatest(k - 1, F.lit(0)))))


def route_alignment(events: DataFrame, route: DataFrame) -> DataFrame:
    """The fewest stations to insert and visits to remove that turn each unit's visits into its model's route.

    What both have in common is their longest common subsequence. Its length
    comes from one pass over the visits that keeps a bit per route position;
    routes of up to 62 positions fit. Attempts are reduced to visits day by day
    before a unit's days are put together.
    """
    position = F.row_number().over(Window.partitionBy("model").orderBy("position")) - 1
    bits = route.select("model", "station", F.call_function("shiftleft", F.lit(1).cast("long"), position).alias("bit"))
    routes = (
        bits.groupBy("model", "station").agg(F.sum("bit").alias("bits"))
        .groupBy("model").agg(F.map_from_entries(F.collect_list(F.struct("station", "bits"))).alias("_places"), F.sum("bits").alias("_route"))
    )
    days = (
        events.join(F.broadcast(route.select("model", "station").distinct()), ["model", "station"], "left_semi")
        .groupBy("model", "unit_id", _day(F.col("epoch_s")).alias("_day"))
        .agg(F.sort_array(F.collect_set(F.struct("epoch_s", "station"))).alias("_attempts"))
        .select("model", "unit_id", "_day", _visits(F.col("_attempts.station")).alias("_visits"))
    )
    units = (
        days.groupBy("model", "unit_id")
        .agg(F.flatten(F.sort_array(F.collect_list(F.struct("_day", "_visits")))["_visits"]).alias("_visits"))
        .withColumn("_visits", _visits("_visits"))
        .join(F.broadcast(routes), "model")
    )

    def step(left: Column, station: Column) -> Column:
        """``left`` has a bit for each route position that adds nothing to the common part so far."""
        here = left.bitwiseAND(F.element_at("_places", station))
        return (left + here).bitwiseOR(left - here).bitwiseAND(F.col("_route"))

    common = F.bit_count("_route") - F.bit_count(F.aggregate("_visits", F.col("_route"), step))
    visits, length = F.size("_visits").cast("long"), F.bit_count("_route").cast("long")
    return units.select("model", "unit_id", visits.alias("visits"), (length - common).alias("missing"), (visits - common).alias("extra")).withColumn(
        "edits", F.col("missing") + F.col("extra")
    )


def departures(events: DataFrame, absence_s: int) -> DataFrame:
    """Failures after which the unit was not seen at any station for ``absence_s`` seconds, and when it was seen next.

    One row per model, unit, station and second (``epoch_s``) with a failure
    and no pass; ``next`` is null if the unit never came back. A null model or
    station is a value of its own.
    """
    unit = ("model", "unit_id")
    moments = (
        events.groupBy(*unit, "epoch_s")
        .agg(
            F.coalesce(F.bool_or(F.col("result") == "PASS"), F.lit(False)).alias("passed"),
            F.collect_set(F.when(F.col("result") == "FAIL", F.struct("station"))).alias("failed_at"),
        )
        .withColumn("_day", _day(F.col("epoch_s")))
    )
    moment = ("epoch_s", "passed", "failed_at")
    within = moments.withColumn("next", F.lead("epoch_s").over(Window.partitionBy(*unit, "_day").orderBy("epoch_s"))).where("next is not null")
    days = moments.groupBy(*unit, "_day").agg(F.min("epoch_s").alias("first"), F.max(F.struct(*moment)).alias("last"))
    overnight = days.withColumn("next", F.lead("first").over(Window.partitionBy(*unit).orderBy("_day"))).select(*unit, "last.*", "next")
    gone = F.coalesce(F.col("next") - F.col("epoch_s") > absence_s, F.lit(True))
    return (
        within.select(*unit, *moment, "next")
        .unionByName(overnight)
        .where(~F.col("passed") & gone)
        .select(*unit, F.explode("failed_at").alias("_at"), "epoch_s", "next")
        .select(*unit, "_at.station", "epoch_s", "next")
    )


def time_to_return(events: DataFrame, end: str = DEFAULT_END, absence_s: int = LONG_ABSENCE_SECONDS) -> DataFrame:
    """Per station, the share of failed units that stay away for longer than so many hours.

    Units not seen again by ``end`` count for as long as they have been
    watched (a product-limit estimate). See :func:`departures` for which units are away.
    """
    hours = F.floor((F.coalesce("next", F.lit(utc_epoch(end))) - F.col("epoch_s")) / 3600)
    counts = (
        departures(events, absence_s)
        .where("station is not null")
        .groupBy("station", hours.alias("hours"))
        .agg(F.count("*").alias("_all"), F.count("next").alias("returned"))
    )
    longer = Window.partitionBy("station").orderBy(F.desc("hours"))
    shorter = Window.partitionBy("station").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.withColumn("at_risk", F.sum("_all").over(longer))
        .where("returned > 0")
        .select("station", "hours", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("still_away"))
    )


def repair_outcomes(segmented: DataFrame) -> DataFrame:
    """What became of units that left a station failed, per station and the defect item they left with.

    The return is the first attempt of the unit's next session at the station.
    """
    sessions = segmented.groupBy(*HISTORY, "session_id").agg(F.min(F.struct(*ORDER)).alias("_first"), F.max(F.struct(*ORDER)).alias("_last"))
    back = F.lead("_first").over(Window.partitionBy(*HISTORY).orderBy("session_id"))
    exits = sessions.withColumn("_back", back).where(F.col("_last.result") == "FAIL")
    returned, result = F.col("_back").isNotNull(), F.col("_back.result")
    same = F.col("_back.fail_item").eqNullSafe(F.col("_last.fail_item"))
    outcome = (
        F.when(~returned, "not_returned").when(result == "PASS", "passed").when((result == "FAIL") & same, "failed_same").when(result == "FAIL", "failed_other")
    ).otherwise("unclear")
    kinds = ("passed", "failed_same", "failed_other", "unclear", "not_returned")
    away = (F.col("_back.epoch_s") - F.col("_last.epoch_s")) / 3600
    return (
        exits.select("station", F.col("_last.fail_item").alias("fail_item"), outcome.alias("_outcome"), away.alias("_away"))
        .groupBy("station", "fail_item")
        .agg(F.count("*").alias("exits"), *[F.count_if(F.col("_outcome") == k).alias(k) for k in kinds], F.avg("_away").alias("mean_hours_away"))
        .withColumn("passed_share", F.try_divide("passed", F.col("exits") - F.col("not_returned")))
        .select("station", "fail_item", "exits", *kinds, "passed_share", "mean_hours_away")
    )


def same_defect_exits(segmented: DataFrame) -> DataFrame:
    """How often units fail with one and the same defect item to the end, within a session and over all sessions of a station."""
    spans = [
        F.min("_first").alias("_first"), F.min("_from").alias("_from"), F.max("_to").alias("_to"),
        F.min("_low").alias("_low"), F.max("_high").alias("_high"), F.bool_and("_failed").alias("_failed"),
    ]
    failed = F.coalesce(F.col("result") == "FAIL", F.lit(False)) & F.col("fail_item").isNotNull()
    attempts = segmented.select(
        *HISTORY, "session_id", F.struct(*ORDER).alias("_first"), F.col("epoch_s").alias("_from"), F.col("epoch_s").alias("_to"),
        F.col("fail_item").alias("_low"), F.col("fail_item").alias("_high"), failed.alias("_failed"),
    )
    sessions = attempts.groupBy(*HISTORY, "session_id").agg(*spans)
    histories = sessions.groupBy(*HISTORY).agg(*spans)

    def counted(spells: DataFrame, retry: bool) -> DataFrame:
        item = F.col("_first.fail_item")
        stayed = F.col("_failed") & (F.col("_low") == F.col("_high")) & (F.col("_from") < F.col("_to"))
        started = spells.where((F.col("_first.result") == "FAIL") & item.isNotNull() & ~item.isin("", "null"))
        return started.select("model", "station", item.alias("fail_item"), F.lit(retry).alias("_retry"), stayed.alias("_stayed"))

    both = counted(sessions, True).unionByName(counted(histories, False))
    count = lambda retry, *more: F.count_if(F.col("_retry") == retry if not more else (F.col("_retry") == retry) & more[0])
    return (
        both.groupBy("model", "station", "fail_item")
        .agg(
            count(True).alias("failed_sessions"), count(True, F.col("_stayed")).alias("retry_exits"),
            count(False).alias("failed_units"), count(False, F.col("_stayed")).alias("retest_exits"),
        )
        .where("failed_sessions > 0")
        .select(
            "model", "station", "fail_item", "failed_sessions", "retry_exits", (F.col("retry_exits") / F.col("failed_sessions")).alias("retry_exit_share"),
            "failed_units", "retest_exits", F.try_divide("retest_exits", "failed_units").alias("retest_exit_share"),
        )
    )


# Check SQL (DuckDB) for these analyses.
def _events_sql(select: str) -> str:
    from retestlens.operators.normalize import NORMALIZED_EVENTS_CTE

    return "WITH " + NORMALIZED_EVENTS_CTE + "," + select


def _segments_sql(select: str) -> str:
    from retestlens.operators.segments import _segment_sql

    return _segment_sql(select)


_ATTEMPTS = """SELECT unit_id, station, upper(result) AS result,
           CASE WHEN regexp_full_match(inspected_at, '[0-9]{{14}}') THEN try_strptime(inspected_at, '%Y%m%d%H%M%S') END AS tested_at
    FROM {}"""

UNLOGGED_FAILURES_SQL = f"""WITH attempts AS ({_ATTEMPTS.format('inspection_log')}),
delivered AS ({_ATTEMPTS.format('late_attempts')}),
missing AS (
    SELECT DISTINCT CAST(measured_at AS TIMESTAMP) AS measured_at, unit_id, station, item FROM readings r
    WHERE unit_id IS NOT NULL AND station IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM attempts a WHERE a.unit_id = r.unit_id AND a.station = r.station AND a.tested_at = CAST(r.measured_at AS TIMESTAMP))
)
SELECT m.measured_at, m.unit_id, m.station, m.item,
       EXISTS (SELECT 1 FROM delivered d WHERE d.unit_id = m.unit_id AND d.station = m.station AND d.tested_at = m.measured_at) AS delivered_late,
       l.tested_at AS last_at, l.station AS last_station, l.result AS last_result,
       CAST(floor(epoch(m.measured_at) - epoch(l.tested_at)) AS BIGINT) AS wait_s
FROM missing m LEFT JOIN LATERAL (
    SELECT * FROM attempts a WHERE a.unit_id = m.unit_id AND a.tested_at < m.measured_at
    ORDER BY tested_at DESC, station DESC NULLS LAST, result DESC NULLS LAST LIMIT 1
) l ON true"""

TIME_TO_RETURN_SQL = _events_sql(
    """
moments AS (
    SELECT model, unit_id, epoch_s, coalesce(bool_or(result = 'PASS'), false) AS passed,
           lead(epoch_s) OVER (PARTITION BY model, unit_id ORDER BY epoch_s) AS next
    FROM events GROUP BY model, unit_id, epoch_s
),
away AS (
    SELECT DISTINCT e.station, m.model, m.unit_id, m.epoch_s, m.next,
           (coalesce(m.next, epoch(TIMESTAMP '2025-08-09 07:00:00')::BIGINT) - m.epoch_s) // 3600 AS hours
    FROM events e JOIN moments m ON m.unit_id = e.unit_id AND m.model IS NOT DISTINCT FROM e.model AND m.epoch_s = e.epoch_s
    WHERE e.result = 'FAIL' AND e.station IS NOT NULL AND NOT m.passed AND (m.next IS NULL OR m.next - m.epoch_s > 3600)
),
counts AS (SELECT station, hours, count(*) AS n, count(next) AS returned FROM away GROUP BY station, hours),
risks AS (SELECT *, sum(n) OVER (PARTITION BY station ORDER BY hours DESC) AS at_risk FROM counts)
SELECT station, CAST(hours AS BIGINT) AS hours, CAST(at_risk AS BIGINT) AS at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY station ORDER BY hours) AS still_away
FROM risks WHERE returned > 0"""
)

_ORDER = """epoch_s {0}, step {0}, station {0}, result {0} {1}, error_code {0} {1}, fail_item {0} {1}, test_name {0} {1}"""

REPAIR_OUTCOMES_SQL = _segments_sql(
    f"""SELECT station, fail_item, count(*) AS exits, count(*) FILTER (WHERE returned AND back = 'PASS') AS passed,
       count(*) FILTER (WHERE returned AND back = 'FAIL' AND back_item IS NOT DISTINCT FROM fail_item) AS failed_same,
       count(*) FILTER (WHERE returned AND back = 'FAIL' AND back_item IS DISTINCT FROM fail_item) AS failed_other,
       count(*) FILTER (WHERE returned AND (back IS NULL OR back NOT IN ('PASS', 'FAIL'))) AS unclear,
       count(*) FILTER (WHERE NOT returned) AS not_returned,
       count(*) FILTER (WHERE returned AND back = 'PASS') / nullif(count(*) FILTER (WHERE returned), 0) AS passed_share,
       avg(away) / 3600 AS mean_hours_away
FROM (
    SELECT l.station, l.result, l.fail_item, f.unit_id IS NOT NULL AS returned, f.result AS back, f.fail_item AS back_item, f.epoch_s - l.epoch_s AS away
    FROM (SELECT *, row_number() OVER (PARTITION BY model, unit_id, station, session_id ORDER BY {_ORDER.format('DESC', 'NULLS LAST')}) AS r,
                 (SELECT min(n.session_id) FROM retry_groups n WHERE n.model = g.model AND n.unit_id = g.unit_id AND n.station = g.station
                  AND n.session_id > g.session_id) AS next_session
          FROM retry_groups g) l
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY model, unit_id, station, session_id ORDER BY {_ORDER.format('ASC', 'NULLS FIRST')}) AS r
               FROM retry_groups) f
      ON f.model = l.model AND f.unit_id = l.unit_id AND f.station = l.station AND f.session_id = l.next_session AND f.r = 1
    WHERE l.r = 1 AND l.result = 'FAIL'
) GROUP BY station, fail_item"""
)


def _exits_sql(key: str) -> str:
    first = f"first({{}} ORDER BY {_ORDER.format('ASC', 'NULLS FIRST')})"
    return f"""SELECT model, station, item, count(*) AS n, count(*) FILTER (WHERE stayed) AS exits FROM (
        SELECT model, station, {first.format('fail_item')} AS item, {first.format('result')} AS result,
               count(*) = count(*) FILTER (WHERE result = 'FAIL' AND fail_item IS NOT NULL)
               AND count(DISTINCT fail_item) = 1 AND count(DISTINCT epoch_s) > 1 AS stayed
        FROM retry_groups GROUP BY model, unit_id, station{key}
    ) WHERE result = 'FAIL' AND item NOT IN ('', 'null') GROUP BY model, station, item"""


SAME_DEFECT_EXITS_SQL = _segments_sql(
    f"""SELECT s.model, s.station, s.item AS fail_item, s.n AS failed_sessions, s.exits AS retry_exits, s.exits / s.n AS retry_exit_share,
       coalesce(h.n, 0) AS failed_units, coalesce(h.exits, 0) AS retest_exits, h.exits / h.n AS retest_exit_share
FROM ({_exits_sql(', session_id')}) s LEFT JOIN ({_exits_sql('')}) h ON h.model = s.model AND h.station = s.station AND h.item = s.item"""
)
