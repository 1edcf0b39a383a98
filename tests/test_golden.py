"""A hand-worked case: eleven units of one model on a supplied two-station route."""

from datetime import datetime, timedelta

import pytest

from retestlens.plans.pipeline import Analysis
from retestlens.sources.readers import rows_source
from retestlens.sources.schema import REPORT_COLUMNS

BASE = datetime(2025, 7, 10, 8, 0, 0)

# (unit, [(offset seconds, result, error code, item, jig, station)])
UNITS = {
    "U1": [(0, "PASS", "", "", "J1", "TOP41")],
    "U2": [(0, "FAIL", "E034", "A", "J1", "TOP41"), (20, "PASS", "", "", "J1", "TOP41")],
    "U3": [
        (0, "FAIL", "E034", "A", "J1", "TOP41"),
        (20, "FAIL", "E034", "A", "J1", "TOP41"),
        (40, "FAIL", "E033", "A", "J1", "TOP41"),
    ],
    "U4": [(0, "FAIL", "", "A", "J1", "TOP41"), (20, "PASS", "E034", "", "J2", "TOP41")],
    "U5": [
        (0, "FAIL", "", "B", "J1", "TOP41"),
        (20, "FAIL", "", "B", "J1", "TOP41"),
        (40, "FAIL", "E034", "C", "J1", "TOP41"),
        (60, "PASS", "", "", "J1", "TOP41"),
    ],
    "U6": [(0, "FAIL", "", "A", "J1", "TOP41")],
    "U7": [(0, "FAIL", "E034", "A", "J1", "TOP41"), (3600, "PASS", "", "", "J1", "TOP41")],
    "U8": [(0, "FAIL", "E034", "A", "J1", "TOP41"), (3601, "PASS", "", "", "J1", "TOP41")],
    "U9": [(0, "PASS", "", "", "J1", "TOP41"), (20, "FAIL", "", "A", "J1", "TOP41")],
    "U10": [(0, "FAIL", "E034", None, "J1", "TOP41"), (20, "PASS", "", "", "J1", "TOP41")],
    "U11": [(0, "FAIL", "E034", "D", "J1", "TOP42"), (20, "FAIL", "E034", "D", "J1", "TOP42")],
}


def raw_rows():
    rows = []
    for i, (unit, attempts) in enumerate(sorted(UNITS.items())):
        start = BASE + timedelta(hours=3 * i)
        for offset, result, code, item, jig, station in attempts:
            t = start + timedelta(seconds=offset)
            rows.append(
                (
                    int(t.strftime("%Y%m%d")),
                    t.strftime("%Y%m%d%H%M%S"),
                    unit,
                    "MA",
                    "L1",
                    "IP1",
                    jig,
                    f"T_{station}",
                    result,
                    item,
                    station,
                    code,
                    "10",
                )
            )
    return rows


def cells(true, false, fixture_changes, rate, none):
    """Report values in column order from the worked table's class cells."""
    t, f = true, false
    return (t[0], f[0], t[1], f[1], float(t[2]), float(f[2]), fixture_changes, float(t[3]), float(f[3]), rate) + (
        (none[0], none[1], float(none[2]), float(none[3])) if none else (None, None, None, None)
    )


EXPECTED = {
    "retry": {
        ("TOP41", "A"): cells((1, 3, 30, 10), (2, 4, 40, 10), 0, 0.33, (3, 3, 30, 10)),
        ("TOP41", "B"): cells((1, 2, 20, 10), (0, 0, 0, 0), 0, 1.0, (3, 3, 30, 10)),
        ("TOP41", "C"): cells((0, 0, 0, 0), (1, 2, 20, 10), 0, 0.0, (3, 3, 30, 10)),
        ("TOP41", ""): cells((0, 0, 0, 0), (1, 2, 20, 10), 0, 0.0, (3, 3, 30, 10)),
        ("TOP42", "D"): cells((1, 2, 20, 10), (0, 0, 0, 0), 0, 1.0, None),
    },
    "retest": {
        ("TOP41", "A"): cells((1, 3, 30, 10), (3, 6, 60, 10), 1, 0.25, (2, 2, 20, 10)),
        ("TOP41", "B"): cells((0, 0, 0, 0), (1, 4, 40, 10), 0, 0.0, (2, 2, 20, 10)),
        ("TOP41", ""): cells((0, 0, 0, 0), (1, 2, 20, 10), 0, 0.0, (2, 2, 20, 10)),
        ("TOP42", "D"): cells((1, 2, 20, 10), (0, 0, 0, 0), 0, 1.0, None),
    },
}


@pytest.fixture(scope="module")
def analysis(spark):
    raw = rows_source(spark, raw_rows())
    route = spark.createDataFrame([("MA", "TOP41", 1), ("MA", "TOP42", 2)], "model string, station string, position int")
    return Analysis(raw, route=route)


@pytest.mark.parametrize("grain", ["retry", "retest"])
def test_golden_report(analysis, grain):
    got = {}
    for r in analysis.report(grain).collect():
        assert r["model"] == "MA"
        assert r["test_name"] == f"T_{r['station']}"
        key = (r["station"], r["first_fail_item"])
        assert key not in got
        got[key] = tuple(r[c] for c in REPORT_COLUMNS[4:])
    assert got == EXPECTED[grain]


def test_report_has_all_columns_when_route_is_empty(spark):
    raw = rows_source(spark, raw_rows())
    empty = spark.createDataFrame([], "model string, station string, position int")
    rep = Analysis(raw, route=empty).report("retry")
    assert tuple(rep.columns) == REPORT_COLUMNS
    assert rep.count() == 0
