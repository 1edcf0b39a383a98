"""Sets of defect items that fail together, against a plain search."""

import math
from collections import defaultdict

import pytest

from retestlens.operators.itemsets import items_failing_together
from retestlens.operators.normalize import normalize
from retestlens.plans import queries as q
from tests.conftest import data_dir


def together(rows, min_share=0.001):
    """Every intersection of units' item sets, counted one by one: {items: (units, lift)}."""
    units = defaultdict(set)
    for unit, items in rows:
        units[unit] |= {part for part in (items or "").split(";") if part}
    sets = [frozenset(s) for s in units.values() if s]
    closed = set()
    for own in set(sets):
        closed |= {own} | {own & other for other in closed}
    out = {}
    for items in closed:
        n = sum(items <= s for s in sets)
        if len(items) > 1 and n >= max(2, min_share * len(sets)):
            chance = math.prod(sum(i in s for s in sets) / len(sets) for i in items)
            out[";".join(sorted(items))] = (n, pytest.approx(n / len(sets) / chance))
    return out


def found(df):
    rows = df.collect()
    assert len({r["items"] for r in rows}) == len(rows)
    return {r["items"]: (r["units"], r["lift"]) for r in rows}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_plain_search(spark, name):
    events = normalize(q.raw_log(spark, data_dir(name)))
    rows = [tuple(r) for r in events.where("result = 'FAIL'").select("unit_id", "fail_item").collect()]
    got = found(q.items_failing_together(spark, data_dir(name)))
    assert got == together(rows) and got


SCHEMA = "unit_id string, result string, fail_item string"


@pytest.mark.parametrize("shard", [1, 5, 1 << 16])
def test_divided_shards_lose_nothing(spark, shard):
    # Made-up units: unit k fails on the items that divide it, and all on one common item.
    rows = [(f"U{k}", ";".join(["all", *[f"i{d}" for d in range(2, 13) if k % d == 0]])) for k in range(1, 121)]
    events = spark.createDataFrame([(u, "FAIL", i) for u, i in rows], SCHEMA)
    assert found(items_failing_together(events, 0.02, shard)) == together(rows, 0.02)


def test_odd_items(spark):
    rows = [("U1", "b;;a"), ("U1", "a"), ("U2", "a"), ("U2", ";b;"), ("U3", None), ("U4", ";"), ("U5", " a"), ("U6", "A;b")]
    events = spark.createDataFrame([(u, "FAIL", i) for u, i in rows] + [("U6", "PASS", "a")], SCHEMA)
    assert found(items_failing_together(events)) == {"a;b": (2, pytest.approx(2 / 4 / (2 / 4 * 3 / 4)))}
    assert items_failing_together(events.where("unit_id = 'U5'")).count() == 0
    assert items_failing_together(events.limit(0)).count() == 0
