"""Properties of the analysis that hold on any log, and the shape of its plans."""

import pytest
from pyspark.sql import functions as F

from retestlens.plans.pipeline import Analysis
from retestlens.sources.readers import read_raw_log, table_path
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_log(spark, table_path(data_dir("odd"), "inspection_log"))


@pytest.fixture(scope="module")
def analysis(raw):
    return Analysis(raw)


def test_result_does_not_depend_on_row_order_or_partitioning(spark, raw, analysis):
    shuffled = raw.repartition(7).orderBy(F.rand(seed=3))
    again = Analysis(shuffled)
    for grain in ("retry", "retest"):
        assert spark_rows(again.report(grain)) == spark_rows(analysis.report(grain))


def test_rates_and_averages_are_in_range(analysis):
    for grain in ("retry", "retest"):
        for r in analysis.report(grain).collect():
            assert 0.0 <= r["reproduction_rate"] <= 1.0
            assert r["true_alarm_avg_duration"] is not None and r["false_alarm_avg_duration"] is not None
            assert r["true_alarm_episodes"] >= 0 and r["false_alarm_episodes"] >= 0


def test_every_attempt_is_in_exactly_one_episode(analysis):
    seg = analysis.segmented
    results = seg.where(F.col("result").isNotNull()).count()
    for grain in ("retry", "retest"):
        frame = analysis.episode_frame(grain)
        assert frame.agg(F.sum("attempts")).first()[0] == results
        key = ["unit_id", "station", "session_id"] + (["retry_id"] if grain == "retry" else [])
        assert frame.count() == seg.select(*key).distinct().count()


def test_retry_groups_nest_in_retest_sessions(analysis):
    seg = analysis.segmented
    per_group = seg.groupBy("unit_id", "station", "session_id", "retry_id").agg(
        F.countDistinct("session_id").alias("sessions")
    )
    assert per_group.where(F.col("sessions") > 1).count() == 0
    retry = analysis.episode_frame("retry").groupBy("unit_id", "station", "session_id").agg(
        F.sum("attempts").alias("a")
    )
    retest = analysis.episode_frame("retest").select("unit_id", "station", "session_id", F.col("attempts").alias("b"))
    joined = retry.join(retest, ["unit_id", "station", "session_id"], "full")
    assert joined.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_functions(analysis):
    for df in (analysis.report("retry"), analysis.report("retest"), analysis.segmented):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_attempts_are_shuffled_once_before_the_summary(analysis):
    plan = analysis.episodes("retry")._jdf.queryExecution().executedPlan().toString()
    # Before adaptive re-planning: one hash exchange of the attempts by unit and no other shuffle.
    assert plan.count("Exchange hashpartitioning(unit_id") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_pushed_filters_reach_the_scan(analysis):
    plan = analysis.events._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(inspected_at" in plan and "unit_id" in plan
