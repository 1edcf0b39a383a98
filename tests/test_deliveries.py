"""Reports kept up to date over late deliveries, against a full run after each."""

import glob
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from retestlens.operators.route import infer_route
from retestlens.operators.normalize import normalize
from retestlens.plans import deliveries as dl
from retestlens.plans import jobs
from retestlens.plans import queries as q
from retestlens.sources.late import late_arrival_merge
from retestlens.sources.schema import LATE_SCHEMA, RAW_SCHEMA, REPORT_COLUMNS
from tests.compare import spark_rows
from tests.conftest import data_dir

STATIONS = ["TOP10", "TOP20", "TOP31", "TOP42", "TOP50", "TOP60", "TOP70"]


def visits(dice, model, units, order, tag):
    """Made-up attempts of units that pass the stations in ``order``; some fail, retry or come back later."""
    rows = []
    for unit in range(units):
        at = datetime(2025, 7, 10 + unit % 20, 8)
        for station in order:
            results = ["PASS"] if unit % 3 else dice.choice([["PASS"], ["FAIL", "PASS"], ["FAIL", "FAIL"], ["FAIL", None, "PASS"]])
            for k, result in enumerate(results):
                at += timedelta(seconds=dice.choice([40, 90, 9000 if k else 60]))
                item = f"{station}_{dice.randrange(3)}" if result == "FAIL" else None
                code = "E034" if k else None
                rows.append(
                    (int(f"{at:%Y%m%d}"), f"{at:%Y%m%d%H%M%S}", f"{tag}{unit}", model, "L1", "10.0.0.1", dice.choice("12"), f"T{station[-1]}", result, item, station, code, str(dice.randrange(5, 90)))
                )
    return rows


@pytest.fixture(scope="module")
def log_and_late(spark):
    """A made-up log and four deliveries: missing rows, another top model, another station order, and copies only."""
    dice = random.Random(5)
    swapped = [*STATIONS[:4], "TOP60", "TOP50", "TOP70"]
    first = visits(dice, "M1", 30, STATIONS, "A") + visits(dice, "M2", 24, STATIONS, "B")
    dice.shuffle(first)
    log, missing = first[60:] + first[60:75], first[:60]
    parts = [
        missing[:30] + log[:3],
        visits(dice, "M2", 12, STATIONS, "C") + missing[:5],
        missing[30:] + visits(dice, "M2", 60, swapped, "D") + visits(dice, "M1", 3, STATIONS, "B"),
        missing[:10],
    ]
    late = [(*row, datetime(2025, 8, 10 + 2 * k, hour, tzinfo=timezone.utc)) for k, rows in enumerate(parts) for row in rows for hour in (0, 23)]
    return spark.createDataFrame(log, RAW_SCHEMA), spark.createDataFrame(late, LATE_SCHEMA)


def test_every_delivery_equals_a_full_run(spark, log_and_late):
    log, late = log_and_late
    work = tempfile.mkdtemp(prefix="retestlens-test-")
    late = late.withColumn("day", dl.received_on())
    days = [r["day"] for r in late.select("day").distinct().orderBy("day").collect()]
    assert len(days) == 4
    # The first two days are applied, then the rest in a second run.
    run = lambda rows: dl.apply_deliveries(log, rows, f"{work}/output", f"{work}/history", top_n=1)
    assert run(late.where(F.col("day") <= days[1])) == days[:2]
    assert run(late) == days[2:]
    history = dl.read_history(spark, f"{work}/history")
    routes = set()
    for day in days:
        merged = late_arrival_merge(log, late.where(F.col("day") <= day))
        full = spark_rows(jobs.both_reports(merged, top_n=1))
        assert spark_rows(history.where(F.col("delivered_on") == day).drop("delivered_on")) == full and full
        routes.add(tuple(spark_rows(infer_route(normalize(merged), top_n=1))))
    assert len(routes) == 3
    published = [spark.read.option("header", True).csv(p).count() for p in glob.glob(f"{work}/output/*.csv")]
    assert len(published) == 2 and sum(published) == len(full)
    before = spark_rows(history)
    assert run(late) == [] and spark_rows(dl.read_history(spark, f"{work}/history")) == before


def test_without_late_rows(spark, log_and_late):
    log, late = log_and_late
    work = tempfile.mkdtemp(prefix="retestlens-test-")
    assert dl.apply_deliveries(log, late.limit(0), f"{work}/output", f"{work}/history") == []
    empty = dl.read_history(spark, f"{work}/history")
    assert empty.columns == ["delivered_on", "grain", *REPORT_COLUMNS] and empty.count() == 0


def test_last_delivery_equals_the_late_rerun(spark):
    history = q.incremental_reports(spark, data_dir("sf0.001"))
    last = history.agg(F.max("delivered_on")).first()[0]
    own = history.where(F.col("delivered_on") == last).drop("delivered_on")
    assert spark_rows(own) == spark_rows(q.late_rerun_reports(spark, data_dir("sf0.001")))


def test_the_log_is_not_copied(spark, log_and_late, monkeypatch):
    log, late = log_and_late
    work = tempfile.mkdtemp(prefix="retestlens-test-")
    copied, copy = [], dl.cut_lineage
    monkeypatch.setattr(dl, "cut_lineage", lambda df: copied.append(copy(df)) or copied[-1])
    first = late.where(dl.received_on() == late.agg(F.min(dl.received_on())).first()[0])
    assert len(dl.apply_deliveries(log, first, f"{work}/output", f"{work}/history", top_n=1)) == 1
    sizes = [df.count() for df in copied if "inspected_at" in df.columns]
    assert sizes == [30], "only the new rows are kept"


def test_only_changing_histories_get_versions(spark):
    events = spark.createDataFrame([("A", "M", 1), ("B", "M", 1), ("B", "M", 3), ("C", "M", 2), ("D", "N", 1)], "unit_id string, model string, since int")
    changed = spark.createDataFrame([("M", [1]), ("N", [1, 2])], "model string, starts array<int>")
    got = dl.in_versions(events, ("unit_id",), changed, 3)
    assert sorted((r["unit_id"], r["since"], r["version"], r["until"]) for r in got.collect()) == [
        ("A", 1, 1, 4),
        ("B", 1, 1, 3),
        ("B", 1, 3, 4),
        ("B", 3, 3, 4),
        ("C", 2, 2, 4),
        ("D", 1, 1, 2),
        ("D", 1, 2, 4),
    ]
