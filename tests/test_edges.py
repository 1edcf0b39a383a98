"""Edge cases on small hand-made logs (all rows below are made up for the tests)."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from retestlens.functions.columns import ratio_2dp
from retestlens.operators.normalize import normalize
from retestlens.operators.route import top_models
from retestlens.plans.pipeline import Analysis
from retestlens.sources.readers import rows_source

T0 = datetime(2025, 7, 10, 8, 0, 0)


def row(unit, t, station="TOP41", result="PASS", code="", item="", duration="10", model="MA", jig="J1", when=None):
    ts = when if when is not None else (T0 + timedelta(seconds=t)).strftime("%Y%m%d%H%M%S")
    return (20250710, ts, unit, model, "L1", "IP1", jig, f"T_{station}", result, item, station, code, duration)


ROUTE = [("MA", "TOP41", 1), ("MA", "TOP42", 2)]


def analysis(spark, rows):
    route = spark.createDataFrame(ROUTE, "model string, station string, position int")
    return Analysis(rows_source(spark, rows), route=route)


def test_blank_unit_ids(spark):
    rows = [row(u, 0) for u in (None, "", "null", "NULL", " ", "U1")]
    kept = sorted(r["unit_id"] for r in normalize(rows_source(spark, rows)).collect())
    assert kept == [" ", "NULL", "U1"]


def test_window_bounds_are_inclusive(spark):
    rows = [
        row("A", 0, when="20250707070000"),
        row("B", 0, when="20250809070000"),
        row("C", 0, when="20250707065959"),
        row("D", 0, when="20250809070001"),
    ]
    assert sorted(r["unit_id"] for r in normalize(rows_source(spark, rows)).collect()) == ["A", "B"]


def test_bad_time_dropped_bad_duration_kept(spark):
    rows = [row("A", 0, when="bad"), row("B", 0, duration="n/a"), row("C", 0, when="2025-07-10 08:00:00")]
    out = normalize(rows_source(spark, rows)).collect()
    assert [(r["unit_id"], r["duration"]) for r in out] == [("B", None)]


def test_volume_tie_goes_to_the_smaller_model(spark):
    vol = spark.createDataFrame(
        [("M1", 9), ("M2", 8), ("M3", 7), ("M4", 6), ("M6", 5), ("M5", 5)], "model string, attempts bigint"
    )
    assert [r["model"] for r in top_models(vol, 5).orderBy("rank").collect()] == ["M1", "M2", "M3", "M4", "M5"]


def test_same_second_retry_shares_the_group(spark):
    rows = [row("U", 0, result="FAIL", item="A"), row("U", 0, result="PASS", code="E034")]
    a = analysis(spark, rows)
    assert sorted(r["retry_id"] for r in a.segmented.collect()) == [1, 1]
    eps = a.episodes("retry").collect()
    assert [(r["alarm"], r["attempts"]) for r in eps] == [("false", 2)]


def test_null_result_counts_duration_not_attempts(spark):
    rows = [row("U", 0, result="PASS"), row("U", 20, result=None)]
    eps = analysis(spark, rows).episodes("retry").collect()
    assert [(r["alarm"], r["attempts"], r["duration"]) for r in eps] == [("none", 1, 20.0)]


def test_fail_fail_abort_is_dropped(spark):
    rows = [row("U", 0, result="FAIL", item="A"), row("U", 20, result="FAIL", item="A"), row("U", 40, result="ABORT")]
    a = analysis(spark, rows)
    assert a.episodes("retry").count() == 0
    assert [r["alarm"] for r in a.episode_frame("retry").collect()] == [None]


def test_item_named_like_its_station_is_baseline_not_defect(spark):
    rows = [row("U", 0, result="FAIL", item="TOP41", code="E034"), row("U", 20, result="FAIL", item="TOP41", code="E034")]
    assert analysis(spark, rows).report("retry").count() == 0


def test_two_test_names_repeat_defect_rows(spark):
    later = (T0 + timedelta(hours=5)).strftime("%Y%m%d%H%M%S")
    other_name = (20250710, later, "B", "MA", "L1", "IP1", "J1", "T_OTHER", "PASS", "", "TOP41", "", "10")
    rows = [row("A", 0), other_name, row("C", 0, result="FAIL", item="X", code="E034"), row("C", 20, result="FAIL", item="X", code="E034")]
    rep = analysis(spark, rows).report("retry").collect()
    assert [r["first_fail_item"] for r in rep] == ["X", "X"]
    assert sorted(r["no_alarm_episodes"] for r in rep) == [1, 1]


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(29, 200, 83.50999999999999, 2)], "t int, n int, d double, a int")
    r = df.select(ratio_2dp("t", "n").alias("rate"), ratio_2dp("d", "a").alias("avg"), ratio_2dp("t", F.lit(0)).alias("z")).first()
    assert (r["rate"], r["avg"], r["z"]) == (0.15, 41.76, 0.0)


def test_wait_before_a_linked_station_opens_a_session(spark):
    # Route with TOP31 linked to TOP42 before it; a two-hour wait before TOP31 opens a session,
    # the same wait before TOP42 (forward progress) does not.
    route = spark.createDataFrame([("MA", "TOP41", 1), ("MA", "TOP42", 2), ("MA", "TOP31", 3)], "model string, station string, position int")
    rows = [row("U", 0, station="TOP41"), row("U", 60, station="TOP42"), row("U", 60 + 7200, station="TOP31")]
    rows += [row("V", 0, station="TOP41"), row("V", 7200, station="TOP42")]
    seg = Analysis(rows_source(spark, rows), route=route).segmented
    got = {(r["unit_id"], r["station"]): r["session_id"] for r in seg.collect()}
    assert got[("U", "TOP31")] == 1 and got[("U", "TOP42")] == 0
    assert got[("V", "TOP42")] == 0


def test_rates_are_rounded_once(spark):
    from retestlens.functions.columns import ratio_2dp

    rows = spark.createDataFrame([(100.0, 20001), (83.51, 2), (1.0, 0), (1.0, 3)], "a double, b long")
    assert [r[0] for r in rows.select(ratio_2dp("a", "b")).collect()] == [0.0, 41.76, 0.0, 0.33]


def test_durations_are_decimal_numbers(spark):
    from retestlens.functions.columns import parse_duration

    texts = ["12.5", "-1", "0", ".5", "NaN", "Infinity", "12d", "0x1p3", "n/a", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "d string").select(parse_duration("d"))
    assert [r[0] for r in rows.collect()] == [12.5, -1.0, 0.0, 0.5] + [None] * 7


def test_hours_are_utc_in_any_session_time_zone(spark):
    from retestlens.streaming.log_stream import station_failure_counts

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = spark.createDataFrame([(7200 + 59, "TOP10", "FAIL", None)], "epoch_s long, station string, result string, error_code string")
        assert station_failure_counts(rows).selectExpr("unix_seconds(hour)").first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_supplied_route_is_broadcast(spark):
    from retestlens.plans.pipeline import Analysis

    events = spark.createDataFrame([("M", "TOP10", "u")], "model string, station string, unit_id string")
    route = spark.createDataFrame([("M", "TOP10", 1)], "model string, station string, position int")
    plan = Analysis(None, events=events, route=route).routed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
