"""Tasks that learn routes and segment histories hold about equally many attempts, whatever the size of the log."""

import re

import pytest
from pyspark.sql import functions as F

from retestlens.operators import route, segments
from retestlens.plans import queries as q
from retestlens.plans.pipeline import Analysis
from retestlens.sources.matching import deal_out
from tests.conftest import data_dir

QUERIES = [
    "episode_class_counts",
    "retest_episodes",
    "period_report_job",
    "report_job",
    "skip_recommendation",
    "fixture_false_alarms",
    "fixture_weekly_false_alarms",
    "reproduction_predictor",
    "retry_time_cost",
    "station_baseline",
]


@pytest.mark.parametrize("query", QUERIES)
def test_a_million_attempts_are_dealt_to_seven_tasks(spark, monkeypatch, query):
    tasks = []

    def noted(rows, n_rows, *columns):
        dealt = deal_out(rows, n_rows, *columns)
        tasks.append(dealt.rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(segments, "deal_out", noted)
    monkeypatch.setattr(Analysis, "unit_sizes", (1_000_000, []))
    getattr(q, query)(spark, data_dir("sf0.001"))
    assert tasks and set(tasks) == {7}


def test_a_unit_larger_than_a_task_is_hot(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") < 180_000, "G").otherwise("U").alias("unit_id"))
    assert segments.measure_units(rows) == (200_000, ["G"])
    halves = rows.withColumn("half", F.rand(1) < 0.5)
    assert segments.measure_units(halves, scope=("half",)) == (200_000, [])


@pytest.mark.parametrize(
    "query",
    [
        "retest_episodes",
        "period_report_job",
        "report_job",
        "skip_recommendation",
        "fixture_false_alarms",
        "fixture_weekly_false_alarms",
        "reproduction_predictor",
        "retry_time_cost",
        "station_baseline",
    ],
)
def test_units_are_dealt_out_when_their_routes_are_learned(spark, monkeypatch, query):
    tasks = []

    def noted(rows, n_rows, *columns):
        dealt = deal_out(rows, n_rows, *columns, task_rows=max(1, -(-n_rows // 9)))
        tasks.append(dealt.rdd.getNumPartitions() if n_rows else 0)
        return dealt

    monkeypatch.setattr(route, "deal_out", noted)
    getattr(q, query)(spark, data_dir("sf0.001"))
    assert max(tasks) == 9


def shuffle_sizes(frame, columns=".*?"):
    """The numbers of tasks that the shuffles of ``frame`` by ``columns`` deal rows to."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(rf"Exchange hashpartitioning\({columns}, (\d+)\)", plan)}


@pytest.mark.parametrize(
    "query",
    [
        "period_report_job",
        "report_job",
        "skip_recommendation",
        "fixture_false_alarms",
        "fixture_weekly_false_alarms",
        "reproduction_predictor",
        "retry_time_cost",
        "station_baseline",
    ],
)
def test_passes_are_dealt_out_before_they_are_combined(spark, monkeypatch, query):
    sizes = []
    tally = route.position_tally

    def noted(unit_stations, scope=()):
        sizes.append(shuffle_sizes(unit_stations))
        return tally(unit_stations, scope)

    monkeypatch.setattr(route, "position_tally", noted)
    monkeypatch.setattr(route, "deal_out", lambda rows, n, *c: deal_out(rows, n, *c, task_rows=max(1, -(-n // 9))))
    getattr(q, query)(spark, data_dir("sf0.001"))
    assert sizes[-1] == {9}


@pytest.mark.parametrize("query", ["period_report_job", "report_job", "skip_recommendation"])
def test_stored_retry_groups_are_dealt_out_when_they_are_rolled_up(spark, monkeypatch, query):
    monkeypatch.setattr(Analysis, "unit_sizes", (1_000_000, []))
    result = getattr(q, query)(spark, data_dir("sf0.001"))
    assert shuffle_sizes(result, r"unit_id#\d+, station#\d+, session_id#\w+") == {7}
