"""Analyses whose results are estimates, samples or predictions, checked against exact or brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from retestlens.functions.columns import utc_date
from retestlens.operators import analytics as an
from retestlens.plans import queries as q
from retestlens.plans.pipeline import Analysis
from retestlens.sources.readers import read_raw_log, table_path
from tests.conftest import data_dir

MID = data_dir("sf0.01")


@pytest.fixture(scope="module")
def analysis(spark):
    return Analysis(read_raw_log(spark, table_path(MID, "inspection_log")))


def test_approx_units_within_five_percent(spark, analysis):
    est = an.approx_units(analysis.events)
    exact = analysis.events.groupBy(utc_date("inspected_at").alias("day"), "model", "station").agg(
        F.count_distinct("unit_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    key = ("day", "model", "station")
    got = {tuple(r[c] for c in key): r for r in est.collect()}
    want = {tuple(r[c] for c in key): r for r in exact.collect()}
    assert got and set(got) == set(want)
    for k, r in want.items():
        assert got[k]["attempts"] == r["n"]
        assert abs(got[k]["units"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_are_within_one_percent_of_rank(spark, analysis):
    got = {(r["station"], r["test_name"]): r for r in an.approx_duration_quantiles(analysis.events).collect()}
    values = {}
    for r in analysis.events.where(F.col("duration").isNotNull()).select("station", "test_name", "duration").collect():
        values.setdefault((r["station"], r["test_name"]), []).append(r["duration"])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[key][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, col)


def test_sampled_histories_are_whole_and_sized(spark, analysis):
    seg = analysis.segmented
    sample = an.sampled_unit_histories(seg, fraction=0.05)
    units = sample.select("model", "unit_id").distinct()
    kept = units.count()
    total = seg.select("model", "unit_id").distinct().count()
    sd = math.sqrt(total * 0.05 * 0.95)
    assert abs(kept - total * 0.05) <= 4 * sd
    whole = seg.join(units, ["model", "unit_id"], "left_semi").count()
    assert whole == sample.count()
    again = an.sampled_unit_histories(seg, fraction=0.05).select("model", "unit_id").distinct().count()
    assert again == kept


def test_predictor_beats_majority_on_held_out_groups(spark, analysis):
    scored = an.reproduction_predictor(analysis.episode_frame("retry")).collect()
    pred = [r for r in scored if r["reproduced"] is not None]
    assert len(pred) > 50
    assert len(scored) > len(pred), "first failures that await their retry are scored too"
    accuracy = sum(r["predicted"] == r["reproduced"] for r in pred) / len(pred)
    frame = analysis.episode_frame("retry")
    train = (
        frame.where(F.col("alarm").isin("true", "false") & (F.col("first_result") == "FAIL"))
        .where(F.col("first_at") < F.lit("2025-08-01 00:00:00").cast("timestamp"))
        .agg(F.avg((F.col("alarm") == "true").cast("double")))
        .first()[0]
    )
    majority = train >= 0.5
    baseline = sum(r["reproduced"] == majority for r in pred) / len(pred)
    assert accuracy >= baseline
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)


def test_multi_window_rates_take_the_largest_rate_per_window(spark):
    rates = q.multi_window_rates(spark, data_dir("sf0.001")).collect()
    windows = q.window_reports(spark, data_dir("sf0.001")).collect()
    best = {}
    for r in windows:
        k = (r["model"], r["station"], r["first_fail_item"])
        best.setdefault(k, {})
        best[k][r["window_id"]] = max(best[k].get(r["window_id"], -1.0), r["reproduction_rate"])
    expected = {k: v for k, v in best.items() if len(v) >= 2}
    assert {(r["model"], r["station"], r["first_fail_item"]): dict(r["rates"]) for r in rates} == expected


def test_skip_recommendation_follows_rates(spark):
    rows = q.skip_recommendation(spark, data_dir("sf0.001")).collect()
    assert rows
    assert all(r["first_fail_item"] for r in rows)
    for r in rows:
        assert r["grain"] in ("retry", "retest")
        if r["recommendation"] == "skip":
            assert r["alarm_episodes"] >= 10 and r["reproduction_rate"] >= 0.9
        if r["recommendation"] == "keep":
            assert r["alarm_episodes"] >= 10 and r["reproduction_rate"] <= 0.1
