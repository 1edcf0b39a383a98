"""Defect items that fail on the same units: closed frequent sets, searched in parallel.

A set is closed if every further item would lose units. Each closed set is
reached once, from a smaller one by adding an item: with items numbered, the
step counts only if the units left share no other item of a lower number that
they did not share before. A step's units are a shard that can be searched on
its own. Units with the same items are one row of it, and a shard with too
many rows for one task is divided again by the next item.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retestlens.sources.lineage import cut_lineage

SHARD = 1 << 16  # different item sets that one task searches
NODE = ("base", "core")  # the closed set that a shard came from, and the item added to it
ALL = -1  # stands in every set, so that its count is the number of units


def _search(sets: list[np.ndarray], weights: np.ndarray, base: np.ndarray, core: int, floor: int):
    """Closed sets with their units, found from ``base`` by adding ``core`` and items numbered above it."""
    items, column = np.unique(np.concatenate(sets), return_inverse=True)
    holds = np.zeros((len(sets), len(items)), bool)
    holds[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), column] = True
    work = [(np.arange(len(sets)), int(np.searchsorted(items, core)), np.isin(items, base))]
    while work:
        rows, core, known = work.pop()
        rows = rows[holds[rows, core]]
        units = weights[rows] @ holds[rows]
        total = weights[rows].sum()
        closed = units == total
        if (closed[:core] != known[:core]).any():
            continue  # reached from another set
        yield items[closed], int(total)
        work += [(rows, k, closed) for k in np.nonzero((units >= floor) & ~closed)[0] if k > core]


def _divide(cells: DataFrame, floor: int) -> tuple[DataFrame, DataFrame]:
    """The closed set of each shard in ``cells``, and the shards that one more item leads to.

    Only shards too large for a task come here, so there are few, and each has
    one row of counts per frequent item: that table is broadcast.
    """
    counts = (
        cells.select(*NODE, "n", F.explode(F.concat(F.array(F.lit(ALL)), "items")).alias("item"))
        .groupBy(*NODE, "item")
        .agg(F.sum("n").alias("units"))
        .groupBy(*NODE)
        .agg(F.max("units").alias("total"), F.collect_list(F.struct("item", "units")).alias("counts"))
    )

    def having(test):
        kept = F.filter("counts", lambda c: (c["item"] != ALL) & test(c))
        return F.array_sort(F.transform(kept, lambda c: c["item"]))

    nodes = counts.select(
        *NODE,
        "total",
        having(lambda c: c["units"] == F.col("total")).alias("closed"),
        having(lambda c: c["units"] >= floor).alias("frequent"),
    ).where(F.filter("closed", lambda i: i < F.col("core")) == F.filter("base", lambda i: i < F.col("core")))
    nodes = cut_lineage(nodes)
    steps = (
        cells.join(F.broadcast(nodes), list(NODE))
        .select("core", "closed", F.array_intersect("items", "frequent").alias("items"), "n")
        .select("*", F.explode(F.filter(F.array_except("items", "closed"), lambda i: i > F.col("core"))).alias("next"))
        .groupBy(F.col("closed").alias("base"), F.col("next").alias("core"), "items")
        .agg(F.sum("n").alias("n"))
    )
    return nodes.select(F.col("closed").alias("items"), F.col("total").alias("units")), steps


def closed_sets(baskets: DataFrame, floor: int, shard: int = SHARD) -> DataFrame:
    """Closed sets (``items``, ``units``) that at least ``floor`` units have.

    ``baskets`` has the item numbers of a unit in ascending order, ``items``,
    and ``n``, how many units have exactly these.
    """

    def mine(key, table):
        base, core = np.array(key[0].as_py(), np.int64), key[1].as_py()
        sets = [np.array(s, np.int64) for s in table.column("items").to_pylist()]
        found = list(_search(sets, table.column("n").to_numpy(), base, core, floor))
        return pa.table(
            {"items": pa.array([s.tolist() for s, _ in found], pa.list_(pa.int32())), "units": pa.array([n for _, n in found], pa.int64())}
        )

    cells = baskets.select(F.array().cast("array<int>").alias("base"), F.lit(ALL).alias("core"), "items", "n")
    found = []
    while True:
        closed, steps = _divide(cells, floor)
        steps = cut_lineage(steps)
        large = cut_lineage(steps.groupBy(*NODE).count().where(F.col("count") > shard).select(*NODE))
        small = steps.join(F.broadcast(large), list(NODE), "left_anti")
        found += [closed, small.groupBy(*NODE).applyInArrow(mine, "items array<int>, units long")]
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found)
        cells = steps.join(F.broadcast(large), list(NODE), "left_semi")


def items_failing_together(events: DataFrame, min_share: float = 0.001, shard: int = SHARD) -> DataFrame:
    """Sets of defect items that fail on the same units, with their units and lift.

    All items that a unit failed on, at any station and time, are one set. A
    set of two or more items is reported if at least ``min_share`` of the units
    with an item, and at least two, have all of it and no further item is
    common to them. ``lift`` compares their number with what independent items
    would give. At most (items per unit) / ``min_share`` items are frequent, so
    their names and counts are handed to every task.
    """
    parts = F.filter(F.split("fail_item", ";"), lambda part: part != "")
    named = cut_lineage(events.where(F.col("result") == "FAIL").select("unit_id", F.explode(parts).alias("item")).distinct())
    total = named.select("unit_id").distinct().count()
    floor = max(2, math.ceil(Decimal(str(min_share)) * total))
    # Rare items first: the shards of the common ones then hold few others to add.
    frequent = named.groupBy("item").agg(F.count(F.lit(1)).alias("units")).where(F.col("units") >= floor).orderBy("units", "item").collect()
    if not frequent:
        return events.sparkSession.createDataFrame([], "items string, units long, lift double")
    numbers = events.sparkSession.createDataFrame([(k, r["item"]) for k, r in enumerate(frequent)], "number int, item string")
    baskets = (
        named.join(F.broadcast(numbers), "item", "left")
        .groupBy("unit_id")
        .agg(F.sort_array(F.collect_list("number")).alias("items"))
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names, shares = F.lit([r["item"] for r in frequent]), F.lit([r["units"] / total for r in frequent])
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, i: product * F.get(shares, i))
    return closed_sets(cut_lineage(baskets), floor, shard).where(F.size("items") > 1).select(
        F.array_join(F.array_sort(F.transform("items", lambda i: F.get(names, i))), ";").alias("items"),
        "units",
        (F.col("units") / F.lit(total) / by_chance).alias("lift"),
    )
