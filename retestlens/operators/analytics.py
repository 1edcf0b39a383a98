"""Analyses built on the segmented history and the episodes.

Yield, fixture health, daily trends, retry cost, the items that reproduce,
line comparisons, cycle times, route deviations, load by hour, cheap
estimates, review samples, a reproduction predictor and skip
recommendations. Every one is an aggregation or a window over data already
reduced to at most one row per station of a unit, so none gathers a unit's or
a model's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retestlens.functions.columns import fixture_id, is_blank, ratio_2dp, utc_date, utc_epoch, utc_hour
from retestlens.operators.segments import ORDER
from retestlens.sources.schema import SEGMENT_COLUMNS

TIE_AFTER_TIME = ("result", "error_code", "fail_item", "test_name")


def first_pass_yield(events: DataFrame) -> DataFrame:
    """Share of units per (model, station) whose first attempt there passed."""
    first = events.groupBy("model", "unit_id", "station").agg(
        F.min(F.struct("epoch_s", *TIE_AFTER_TIME)).alias("_first")
    )
    return (
        first.groupBy("model", "station")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_if(F.col("_first.result") == "PASS").alias("first_pass"),
        )
        .withColumn("pass_share", F.col("first_pass") / F.col("units"))
    )


def _alarms(episode_frame: DataFrame) -> DataFrame:
    return episode_frame.where(F.col("alarm").isin("true", "false"))


def fixture_false_alarms(retry_frame: DataFrame) -> DataFrame:
    """True and false alarms per (station, fixture of the first attempt), with the false share."""
    return (
        _alarms(retry_frame)
        .groupBy("station", F.col("first_fixture").alias("fixture"))
        .agg(
            F.count_if(F.col("alarm") == "true").alias("true_alarms"),
            F.count_if(F.col("alarm") == "false").alias("false_alarms"),
        )
        .withColumn("false_share", F.col("false_alarms") / (F.col("true_alarms") + F.col("false_alarms")))
    )


def daily_alarm_trend(retry_episodes: DataFrame) -> DataFrame:
    """Retry episodes of each class per (UTC day of the first attempt, model, station)."""
    return retry_episodes.groupBy(utc_date("first_at").alias("day"), "model", "station").agg(
        F.count_if(F.col("alarm") == "true").alias("true_alarms"),
        F.count_if(F.col("alarm") == "false").alias("false_alarms"),
        F.count_if(F.col("alarm") == "none").alias("no_alarms"),
        F.sum("attempts").alias("attempts"),
    )


def retry_time_cost(retry_episodes: DataFrame) -> DataFrame:
    """Test time of retries that ended in a pass, per (model, station), and its share of all retry time."""
    false = F.col("alarm") == "false"
    return (
        retry_episodes.groupBy("model", "station")
        .agg(
            F.count_if(false).alias("episodes"),
            F.sum(F.when(false, F.col("attempts") - 1)).alias("retry_attempts"),
            F.sum(F.when(false, F.col("duration"))).alias("duration"),
            F.sum("duration").alias("_all"),
        )
        .where(F.col("episodes") > 0)
        .select(
            "model",
            "station",
            "episodes",
            "retry_attempts",
            "duration",
            F.try_divide(F.col("duration"), F.col("_all")).alias("share"),
        )
    )


def top_reproducing_items(report: DataFrame, k: int = 10) -> DataFrame:
    """Per (model, station), the ``k`` report rows with most reproduced episodes."""
    w = Window.partitionBy("model", "station").orderBy(
        F.desc("true_alarm_episodes"), F.asc_nulls_first("first_fail_item"), F.asc_nulls_first("test_name")
    )
    return (
        report.where(F.col("true_alarm_episodes") > 0)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("model", "station", "rank", "first_fail_item", "test_name", "true_alarm_episodes", "reproduction_rate")
    )


def line_alarm_comparison(retry_frame: DataFrame, line_info: DataFrame) -> DataFrame:
    """Reproduction rate per (site, line, station), lines taken from each episode's first attempt.

    line_info is a small fixed table and is broadcast.
    """
    sites = F.broadcast(line_info.select(F.col("line").alias("_line"), "site"))
    return (
        _alarms(retry_frame)
        .join(sites, F.col("first_line") == F.col("_line"), "left")
        .groupBy("site", F.col("first_line").alias("line"), "station")
        .agg(
            F.count_if(F.col("alarm") == "true").alias("true_alarms"),
            F.count_if(F.col("alarm") == "false").alias("false_alarms"),
        )
        .withColumn("reproduction_rate", ratio_2dp("true_alarms", F.col("true_alarms") + F.col("false_alarms")))
    )


def unit_cycle_time(segmented: DataFrame) -> DataFrame:
    """Each unit's first and last attempt, hours between, attempts, sessions and retries."""
    return segmented.groupBy("model", "unit_id").agg(
        F.min("inspected_at").alias("first_at"),
        F.max("inspected_at").alias("last_at"),
        ((F.max("epoch_s") - F.min("epoch_s")) / 3600.0).alias("hours"),
        F.count(F.lit(1)).alias("attempts"),
        (F.max("session_id") + 1).alias("sessions"),
        F.sum("opens_retry").cast("long").alias("retries"),
    )


def route_deviations(segmented: DataFrame) -> DataFrame:
    """Units whose first pass through the stations (session 0) went back to an earlier step.

    Each unit is first reduced to one row per station (its first attempt
    there), so the ordering window sees at most one row per station.
    """
    firsts = (
        segmented.where(F.col("session_id") == 0)
        .groupBy("model", "unit_id", "station")
        .agg(F.min(F.struct(*[F.col(c) for c in ORDER])).alias("_k"))
        .withColumn("step", F.col("_k.step"))
    )
    w = Window.partitionBy("model", "unit_id").orderBy("_k")
    flagged = firsts.withColumn(
        "_wrong", F.coalesce(F.col("step") < F.max("step").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    )
    per_unit = flagged.groupBy("model", "unit_id").agg(
        F.min(F.when(F.col("_wrong"), F.struct("_k", "station"))).alias("_first_wrong"),
        F.array_sort(F.collect_list(F.struct("_k", "station"))).alias("_visits"),
    )
    return per_unit.where(F.col("_first_wrong").isNotNull()).select(
        "model",
        "unit_id",
        F.col("_first_wrong.station").alias("first_wrong_station"),
        F.transform("_visits", lambda v: v["station"]).alias("stations"),
    )


def attempts_histogram(retry_episodes: DataFrame) -> DataFrame:
    """How many retry episodes take a given number of attempts, per station and class."""
    return retry_episodes.groupBy("station", "alarm", "attempts").agg(F.count(F.lit(1)).alias("episodes"))


def hourly_station_load(events: DataFrame) -> DataFrame:
    """Attempts, busy seconds and fixtures in use per station and UTC hour of day."""
    return events.groupBy("station", utc_hour("inspected_at").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum(F.when(F.col("duration") > 0, F.col("duration"))), F.lit(0.0)).alias("busy_seconds"),
        F.count_distinct(fixture_id("reader_ip", "jig")).alias("fixtures"),
    )


def approx_units(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct units per (day, model, station) from a mergeable HLL sketch; exact attempt counts.

    The sketch keeps small groups as a list of 26-bit hashes, so they are
    counted almost exactly, and with 2^14 buckets large groups stay within
    about 1% (a 5% miss would be six standard errors). Sketches merge
    map-side, so a group's units are never gathered in one place.
    """
    return events.groupBy(utc_date("inspected_at").alias("day"), "model", "station").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("unit_id", lg_k)).alias("units"),
        F.count(F.lit(1)).alias("attempts"),
    )


def approx_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile test time per (station, test name), from a quantile sketch."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        events.where(F.col("duration").isNotNull())
        .groupBy("station", "test_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("station", "test_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def sampled_unit_histories(segmented: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Whole histories of a random sample of units, each kept with probability ``fraction``.

    The draw is a hash of (seed, model, unit), so it needs no shuffle, keeps
    or drops all rows of a unit together, and is the same on every rerun.
    """
    u = F.xxhash64(F.lit(seed), "model", "unit_id").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return segmented.where(u < fraction).select(*SEGMENT_COLUMNS)


def multi_window_rates(window_report: DataFrame) -> DataFrame:
    """Reproduction rates of items that appear in two or more report windows, keyed by window."""
    per_window = window_report.groupBy("model", "station", "first_fail_item", "window_id").agg(
        F.max("reproduction_rate").alias("rate")
    )
    return (
        per_window.groupBy("model", "station", "first_fail_item")
        .agg(F.map_from_entries(F.collect_list(F.struct("window_id", "rate"))).alias("rates"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("model", "station", "first_fail_item", "rates")
    )


def reproduction_predictor(
    retry_frame: DataFrame, split_at: str = "2025-08-01 00:00:00", prior_weight: float = 50.0
) -> DataFrame:
    """Predict from a first failure whether its retry group will reproduce it.

    Retry groups that start with a FAIL and were retried (true or false alarms)
    before ``split_at`` train the model. Predicted are those from ``split_at``
    on, and with them first failures that still await their retry, whose
    ``reproduced`` is NULL. The model is a reproduction rate per (model, station, item),
    shrunk towards its station's rate and that towards the overall rate with
    ``prior_weight`` pseudo-episodes. Training tables have one row per item
    and are joined, not collected.
    """
    cut = utc_epoch(split_at)
    retried = F.col("alarm").isin("true", "false")
    awaiting = F.col("alarm").isNull() & (F.col("attempts") == 1)
    failures = (
        retry_frame.where((F.col("first_result") == "FAIL") & (retried | awaiting))
        .withColumn("reproduced", F.col("alarm") == "true")
        .withColumn("_early", F.unix_seconds("first_at") < cut)
    )
    train = failures.where(F.col("_early") & F.col("reproduced").isNotNull())
    overall = train.agg(F.avg(F.col("reproduced").cast("double")).alias("_p0"))
    station = train.groupBy("model", "station").agg(
        F.count_if("reproduced").alias("_ts"), F.count(F.lit(1)).alias("_ns")
    )
    item = train.groupBy("model", "station", "first_fail_item").agg(
        F.count_if("reproduced").alias("_ti"), F.count(F.lit(1)).alias("_ni")
    )
    a = F.lit(prior_weight)
    test = (
        failures.where(~F.col("_early"))
        .crossJoin(F.broadcast(overall))
        .join(station, ["model", "station"], "left")
        .join(item, ["model", "station", "first_fail_item"], "left")
    )
    p0 = F.coalesce("_p0", F.lit(0.5))
    p_station = (F.coalesce("_ts", F.lit(0)) + a * p0) / (F.coalesce("_ns", F.lit(0)) + a)
    p_item = (F.coalesce("_ti", F.lit(0)) + a * p_station) / (F.coalesce("_ni", F.lit(0)) + a)
    return test.select(
        "unit_id",
        "station",
        "session_id",
        "retry_id",
        "model",
        "first_fail_item",
        "first_at",
        "reproduced",
        p_item.alias("probability"),
        (p_item >= 0.5).alias("predicted"),
    )


def skip_recommendation(
    summaries: DataFrame, min_episodes: int = 10, skip_rate: float = 0.9, keep_rate: float = 0.1
) -> DataFrame:
    """Recommend, per defect item and grain, whether retries or retests can be skipped.

    ``summaries`` holds the alarm summaries of both grains with a ``grain``
    column. Episodes without a named first item, mostly those that began with a
    pass, get no advice. An item whose failures reproduce at least ``skip_rate`` of the time
    over at least ``min_episodes`` alarm episodes is a real defect: testing it
    again only repeats the failure, so the retry or retest can be skipped and
    the unit sent to repair ('skip'). One that reproduces at most
    ``keep_rate`` of the time is mostly a false alarm that the retry clears
    ('keep'). Everything else, or too little evidence, is 'review'.
    ``saved_seconds`` is the test time of the repeated attempts in reproduced
    episodes, which skipping would have saved.
    """
    episodes = F.col("true_alarm_episodes") + F.col("false_alarm_episodes")
    rate = F.col("reproduction_rate")
    enough = episodes >= min_episodes
    return (
        summaries.where(~is_blank("first_fail_item") & (F.col("first_fail_item") != F.col("station")))
        .where(episodes > 0)
        .select(
            "grain",
            "model",
            "station",
            "test_name",
            "first_fail_item",
            episodes.alias("alarm_episodes"),
            "reproduction_rate",
            (F.col("true_alarm_avg_duration") * (F.col("true_alarm_attempts") - F.col("true_alarm_episodes"))).alias(
                "saved_seconds"
            ),
            F.when(enough & (rate >= skip_rate), "skip")
            .when(enough & (rate <= keep_rate), "keep")
            .otherwise("review")
            .alias("recommendation"),
        )
    )


# Check SQL (DuckDB) for the analyses with exact results.
def _episodes_sql(select: str) -> str:
    from retestlens.operators.episodes import episode_sql

    return episode_sql(select)


def _segments_sql(select: str) -> str:
    from retestlens.operators.segments import _segment_sql

    return _segment_sql(select)


def _events_sql(select: str) -> str:
    from retestlens.operators.normalize import NORMALIZED_EVENTS_CTE

    return "WITH " + NORMALIZED_EVENTS_CTE + "\n" + select


FIRST_PASS_YIELD_SQL = _events_sql(
    """SELECT model, station, count(*)::BIGINT AS units,
       count(*) FILTER (WHERE first_result = 'PASS')::BIGINT AS first_pass,
       count(*) FILTER (WHERE first_result = 'PASS') / count(*) AS pass_share
FROM (
    SELECT model, unit_id, station,
           first(result ORDER BY inspected_at, result NULLS FIRST, error_code NULLS FIRST, fail_item NULLS FIRST,
                 test_name NULLS FIRST) AS first_result
    FROM events GROUP BY model, unit_id, station
) GROUP BY model, station"""
)
FIXTURE_FALSE_ALARMS_SQL = _episodes_sql(
    """SELECT station, first_fixture AS fixture,
       count(*) FILTER (WHERE alarm = 'true')::BIGINT AS true_alarms,
       count(*) FILTER (WHERE alarm = 'false')::BIGINT AS false_alarms,
       count(*) FILTER (WHERE alarm = 'false') / count(*) AS false_share
FROM retry_episodes WHERE alarm IN ('true', 'false') GROUP BY station, first_fixture"""
)
DAILY_ALARM_TREND_SQL = _episodes_sql(
    """SELECT CAST(first_at AS DATE) AS day, model, station,
       count(*) FILTER (WHERE alarm = 'true')::BIGINT AS true_alarms,
       count(*) FILTER (WHERE alarm = 'false')::BIGINT AS false_alarms,
       count(*) FILTER (WHERE alarm = 'none')::BIGINT AS no_alarms,
       sum(attempts)::BIGINT AS attempts
FROM retry_episodes GROUP BY 1, 2, 3"""
)
RETRY_TIME_COST_SQL = _episodes_sql(
    """SELECT model, station, count(*) FILTER (WHERE alarm = 'false')::BIGINT AS episodes,
       sum(attempts - 1) FILTER (WHERE alarm = 'false')::BIGINT AS retry_attempts,
       sum(duration) FILTER (WHERE alarm = 'false') AS duration,
       sum(duration) FILTER (WHERE alarm = 'false') / NULLIF(sum(duration), 0) AS share
FROM retry_episodes GROUP BY model, station HAVING count(*) FILTER (WHERE alarm = 'false') > 0"""
)


def _top_items_sql() -> str:
    from retestlens.operators.reports import RETRY_REPORT_SQL

    return f"""SELECT model, station, rank, first_fail_item, test_name, true_alarm_episodes, reproduction_rate FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY model, station ORDER BY true_alarm_episodes DESC,
                   first_fail_item NULLS FIRST, test_name NULLS FIRST) AS INTEGER) AS rank
    FROM ({RETRY_REPORT_SQL}) WHERE true_alarm_episodes > 0
) WHERE rank <= 10"""


TOP_REPRODUCING_ITEMS_SQL = _top_items_sql()
LINE_ALARM_COMPARISON_SQL = _episodes_sql(
    """SELECT l.site, e.first_line AS line, e.station,
       count(*) FILTER (WHERE alarm = 'true')::BIGINT AS true_alarms,
       count(*) FILTER (WHERE alarm = 'false')::BIGINT AS false_alarms,
       CAST(round(CAST(count(*) FILTER (WHERE alarm = 'true') / count(*) AS DECIMAL(38, 12)), 2) AS DOUBLE)
           AS reproduction_rate
FROM retry_episodes e LEFT JOIN line_info l ON e.first_line = l.line
WHERE alarm IN ('true', 'false') GROUP BY 1, 2, 3"""
)
UNIT_CYCLE_TIME_SQL = _segments_sql(
    """SELECT model, unit_id, min(inspected_at) AS first_at, max(inspected_at) AS last_at,
       (max(epoch_s) - min(epoch_s)) / 3600.0 AS hours, count(*)::BIGINT AS attempts,
       max(session_id) + 1 AS sessions,
       count(*) FILTER (WHERE error_code = 'E034' AND visit_row > 1
                        AND (prev_error_code IS NULL OR prev_error_code IN ('', 'null')))::BIGINT AS retries
FROM retry_groups GROUP BY model, unit_id"""
)
ROUTE_DEVIATIONS_SQL = _segments_sql(
    """, firsts AS (
    SELECT model, unit_id, station, step, rk FROM (
        SELECT *, row_number() OVER (PARTITION BY model, unit_id, station ORDER BY inspected_at, step NULLS FIRST,
               station NULLS FIRST, result NULLS FIRST, error_code NULLS FIRST, fail_item NULLS FIRST,
               test_name NULLS FIRST, reader_ip NULLS FIRST, jig NULLS FIRST, line NULLS FIRST,
               duration NULLS FIRST, dt NULLS FIRST) AS r,
               row_number() OVER (PARTITION BY model, unit_id ORDER BY inspected_at, step NULLS FIRST,
               station NULLS FIRST, result NULLS FIRST, error_code NULLS FIRST, fail_item NULLS FIRST,
               test_name NULLS FIRST, reader_ip NULLS FIRST, jig NULLS FIRST, line NULLS FIRST,
               duration NULLS FIRST, dt NULLS FIRST) AS rk
        FROM retry_groups WHERE session_id = 0
    ) WHERE r = 1
), marked AS (
    SELECT *, step < max(step) OVER (PARTITION BY model, unit_id ORDER BY rk
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wrong
    FROM firsts
)
SELECT model, unit_id, first(station ORDER BY rk) FILTER (WHERE wrong) AS first_wrong_station,
       list(station ORDER BY rk) AS stations
FROM marked GROUP BY model, unit_id HAVING bool_or(coalesce(wrong, false))"""
).replace("\n, firsts AS", ", firsts AS")
ATTEMPTS_HISTOGRAM_SQL = _episodes_sql(
    "SELECT station, alarm, attempts, count(*)::BIGINT AS episodes FROM retry_episodes GROUP BY 1, 2, 3"
)
HOURLY_STATION_LOAD_SQL = _events_sql(
    """SELECT station, CAST(hour(inspected_at) AS INTEGER) AS hour_of_day, count(*)::BIGINT AS attempts,
       coalesce(sum(duration) FILTER (WHERE duration > 0), 0)::DOUBLE AS busy_seconds,
       count(DISTINCT concat_ws('_', reader_ip, jig))::BIGINT AS fixtures
FROM events GROUP BY 1, 2"""
)


def fixture_weekly_false_alarms(retry_frame: DataFrame) -> DataFrame:
    """True and false alarms per (station, fixture, week of the first attempt), with the false share.

    A fixture whose false share climbs week over week is failing good units;
    the week starts on Monday (UTC).
    """
    week = F.date_trunc("week", F.to_timestamp(utc_date("first_at"))).cast("date")
    return (
        _alarms(retry_frame)
        .groupBy("station", F.col("first_fixture").alias("fixture"), week.alias("week"))
        .agg(
            F.count_if(F.col("alarm") == "true").alias("true_alarms"),
            F.count_if(F.col("alarm") == "false").alias("false_alarms"),
        )
        .withColumn("false_share", F.col("false_alarms") / (F.col("true_alarms") + F.col("false_alarms")))
    )


def golden_unit_stability(events: DataFrame, threshold: int = 50) -> DataFrame:
    """Daily results of reference units at each station: attempts, pass share, mean and spread of test time.

    Reference (golden sample) units are those with more than ``threshold``
    attempts in the log; their results should not move from day to day, so a
    drift points at the rig, not at the product. Both sides are aggregated
    (map-side) before the units are matched, so a unit tested all day long
    reaches the join as a few rows per day.
    """
    busy = events.groupBy("model", "unit_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > threshold)
    daily = events.groupBy("model", "unit_id", "station", utc_date("inspected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        (F.count_if(F.col("result") == "PASS") / F.count(F.lit(1))).alias("pass_share"),
        F.avg("duration").alias("mean_duration"),
        F.stddev_samp("duration").alias("sd_duration"),
    )
    return daily.join(busy.select("model", "unit_id"), ["model", "unit_id"], "left_semi")


FIXTURE_WEEKLY_FALSE_ALARMS_SQL = _episodes_sql(
    """SELECT station, first_fixture AS fixture, CAST(date_trunc('week', CAST(first_at AS DATE)) AS DATE) AS week,
       count(*) FILTER (WHERE alarm = 'true')::BIGINT AS true_alarms,
       count(*) FILTER (WHERE alarm = 'false')::BIGINT AS false_alarms,
       count(*) FILTER (WHERE alarm = 'false') / count(*) AS false_share
FROM retry_episodes WHERE alarm IN ('true', 'false') GROUP BY 1, 2, 3"""
)
GOLDEN_UNIT_STABILITY_SQL = _events_sql(
    """SELECT model, unit_id, station, CAST(inspected_at AS DATE) AS day, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE result = 'PASS') / count(*) AS pass_share,
       avg(duration) AS mean_duration, stddev_samp(duration) AS sd_duration
FROM events
WHERE (model, unit_id) IN (SELECT (model, unit_id) FROM events GROUP BY model, unit_id HAVING count(*) > 50)
GROUP BY 1, 2, 3, 4"""
)
