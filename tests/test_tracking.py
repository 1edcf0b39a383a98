"""Units followed over days, against plain versions, on the test tables and on made-up attempts."""

from itertools import groupby

import pytest
from retestlens.operators import tracking as tr
from retestlens.operators.normalize import normalize
from retestlens.plans import queries as q
from retestlens.sources.readers import rows_source
from retestlens.sources.lineage import shared_work_folder
from retestlens.streaming.overdue_stream import overdue_units, stream_overdue_units
from tests.conftest import data_dir


def common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for k, y in enumerate(b):
            row.append(last[k] + 1 if x == y else max(last[k + 1], row[k]))
    return row[-1]


def aligned(rows, route):
    """Plain alignment of (model, unit, time, station) rows with {model: stations}."""
    out = {}
    rows = sorted((r for r in rows if r[3] in route.get(r[0], ())), key=lambda r: (r[0], r[1], r[2], r[3]))
    for (model, unit), own in groupby(rows, key=lambda r: r[:2]):
        visits = [station for station, _ in groupby(r[3] for r in own)]
        same = common_length(visits, route[model])
        missing, extra = len(route[model]) - same, len(visits) - same
        out[model, unit] = (len(visits), missing, extra, missing + extra)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_alignment_equals_plain_version(spark, name):
    a = q.analysis(spark, data_dir(name))
    route = {}
    for r in sorted(a.route.collect(), key=lambda r: r["position"]):
        route.setdefault(r["model"], []).append(r["station"])
    rows = [(r["model"], r["unit_id"], r["epoch_s"], r["station"]) for r in a.events.collect()]
    got = {(r["model"], r["unit_id"]): tuple(r)[2:] for r in q.route_alignment(spark, data_dir(name)).collect()}
    assert got == aligned(rows, route) and got


def attempts(spark, rows):
    """Made-up (time, unit, station, result, duration) attempts on one fixture per unit."""
    raw = [(int(at[:8]), at, u, "M", "L1", "10.0.0." + u[-1], "J1", "T", r, "a" if r == "FAIL" else None, s, None, d) for at, u, s, r, d in rows]
    return rows_source(spark, raw)


def test_alignment_over_midnight_and_repeated_stations(spark):
    rows = [("20250801235900", "U1", "A"), ("20250802000100", "U1", "A"), ("20250802000200", "U1", "B"), ("20250803000200", "U1", "A"), ("20250803000300", "U1", "C")]
    events = normalize(attempts(spark, [(*r, "PASS", "1") for r in rows]))
    route = spark.createDataFrame([("M", 1, "A"), ("M", 3, "B"), ("M", 4, "D"), ("M", 7, "A")], "model string, position int, station string")
    (got,) = tr.route_alignment(events, route).collect()
    assert tuple(got)[2:] == (3, 1, 0, 1)


def test_return_after_days(spark):
    rows = [
        ("20250801230000", "U1", "A", "FAIL", "1"), ("20250803010000", "U1", "B", "PASS", "1"),
        ("20250801230000", "U2", "A", "FAIL", "1"), ("20250801233000", "U2", "A", "PASS", "1"),
        ("20250802000000", "U3", "A", "FAIL", "1"), ("20250802120000", "U4", "A", "FAIL", "1"), ("20250802220000", "U4", "A", "FAIL", "1"),
    ]
    got = [tuple(r) for r in tr.time_to_return(normalize(attempts(spark, rows))).orderBy("hours").collect()]
    # U4 is away for 10 hours and then for good, U1 for 26, U3 for good.
    assert got == [("A", 10, 4, 1, 0.75), ("A", 26, 3, 1, 0.5)]


def test_unlogged_failure_of_a_later_day(spark):
    log = attempts(spark, [("20250801230000", "U1", "A", "fail", "1"), ("20250801230000", "U1", "B", None, "1"), ("20250804000000", "U1", "A", "PASS", "1")])
    readings = spark.sql("select timestamp_seconds(1754265600) measured_at, 'U1' unit_id, 'C' station, null item, 1L value, 2L low_limit, 3L high_limit")
    (got,) = tr.unlogged_failures(log, log.limit(0), readings).collect()
    # The reading falls on the second of the last log row, which is no earlier attempt.
    assert (got["delivered_late"], got["last_station"], got["last_result"], got["wait_s"]) == (False, "B", None, 49 * 3600)


def test_alerts_are_raised_withdrawn_and_closed(spark):
    work = shared_work_folder(spark, "overdue-test")

    def arrive(*rows):
        attempts(spark, rows).write.mode("append").parquet(f"{work}/landing")
        query = stream_overdue_units(spark, f"{work}/landing", f"{work}/log", f"{work}/bad", f"{work}/alerts", f"{work}/ckpt")
        query.awaitTermination()
        alerts = overdue_units(spark, f"{work}/alerts").collect()
        return sorted((r["unit_id"], r["station"], r["returned_at"] and r["returned_at"].day) for r in alerts)

    assert arrive(("20250801100000", "U1", "A", "FAIL", "1"), ("20250801100000", "U2", "A", "FAIL", "1")) == []
    # Another unit moves the clock on by over a day.
    assert arrive(("20250802100001", "U3", "B", "PASS", "1")) == [("U1", "A", None), ("U2", "A", None)]
    # A late row shows that U1 came back in time; U2 returns days later.
    assert arrive(("20250801230000", "U1", "B", "PASS", "1"), ("20250805100000", "U2", "A", "PASS", "1")) == [("U2", "A", 5)]
