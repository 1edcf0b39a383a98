"""Hot units are segmented in time buckets; the result must not change."""

import pytest
from pyspark.sql import functions as F

from retestlens.operators.segments import time_buckets
from retestlens.plans.pipeline import Analysis
from retestlens.plans.queries import raw_log
from retestlens.sources.schema import SEGMENT_COLUMNS
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bucketed_segmentation_equals_plain(spark, folder):
    raw = raw_log(spark, data_dir(folder))
    plain = Analysis(raw)
    # A floor of 3 rows makes most units hot and cuts them into buckets of about 3 rows.
    split = Analysis(raw, hot_unit_rows=3)
    assert plain.hot_units == []
    assert len(split.hot_units) > 10
    cols = list(SEGMENT_COLUMNS) + ["unit_prev_step", "gap_s", "opens_session", "opens_retry"]
    assert spark_rows(split.segmented.select(*cols)) == spark_rows(plain.segmented.select(*cols))
    assert spark_rows(split.report("retry")) == spark_rows(plain.report("retry"))


def test_a_burst_is_cut_by_counts(spark):
    # Most rows of the unit fall into one hour of a month.
    seconds = [0, 2_000_000] + [1_000_000 + k // 2 for k in range(1000)] + [1_000_100] * 30
    rows = spark.createDataFrame([("G", s) for s in seconds], "unit_id string, epoch_s long")
    buckets = time_buckets(rows, 100)
    assert buckets.count() == len(set(seconds))
    sizes = {r["_bucket"]: r["count"] for r in rows.join(buckets, ["unit_id", "epoch_s"]).groupBy("_bucket").count().collect()}
    assert sum(sizes.values()) == len(seconds) and len(sizes) > 9 and max(sizes.values()) < 100 + 32
    order = [r["_bucket"] for r in buckets.orderBy("epoch_s").collect()]
    assert order == sorted(order)


def test_bursts_of_one_hour_equal_plain_segmentation(spark):
    raw = raw_log(spark, data_dir("sf0.001"))
    # All attempts of the log squeezed into one hour, as many of them in the same second.
    squeezed = raw.where("length(inspected_at) = 14").withColumn("inspected_at", F.concat(F.lit("2025080110"), F.substring("inspected_at", 11, 4)))
    plain, split = Analysis(squeezed), Analysis(squeezed, hot_unit_rows=4)
    assert len(split.hot_units) > 10
    assert spark_rows(split.segmented.select(*SEGMENT_COLUMNS)) == spark_rows(plain.segmented.select(*SEGMENT_COLUMNS))


def test_hot_units_read_the_log_once(spark):
    segmented = Analysis(raw_log(spark, data_dir("sf0.001")), hot_unit_rows=20).segmented
    plan = segmented._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1, "hot rows come from the checkpoint"


def test_every_unit_over_the_limit_is_hot(spark):
    a = Analysis(raw_log(spark, data_dir("sf0.001")), hot_unit_rows=20)
    rows = [r["count"] for r in a.events.groupBy("unit_id").count().collect()]
    assert len(a.hot_units) == sum(n > 20 for n in rows) <= sum(rows) / 20


@pytest.mark.parametrize("given", [False, True])
def test_the_route_is_broadcast_whatever_its_estimated_size(spark, given):
    raw = raw_log(spark, data_dir("sf0.001"))
    route = Analysis(raw).route if given else None
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = Analysis(raw, route=route).routed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
