"""Both reports after each day's late deliveries, by redoing only what a delivery changes.

A late row changes the history of its own unit. It may also change which
stations lie on a model's route, and with them the histories of that model's
units. So each history is kept in versions: one from the first delivery on,
and a new one from every delivery that brought the unit a row or its model
another route. Each version is segmented once, its episodes are summed with
those of all units whose version lasts equally long, and a delivery's report
adds up the sums that hold on its day. The route of each day is learned in the
same way, from versions of the units' passes.

Deliveries are numbered from 1; ``since`` is the one that brought a row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retestlens.operators import episodes as ep
from retestlens.operators import reports as rp
from retestlens.operators import route as rt
from retestlens.operators.normalize import normalize
from retestlens.operators.params import DEFAULT_END, DEFAULT_START, MIN_ROUTE_LENGTH, TOP_N
from retestlens.operators.segments import routed_steps, segment_frame
from retestlens.sources.late import new_late_rows
from retestlens.sources.lineage import cut_lineage, shared_work_folder
from retestlens.sources.matching import set_apart
from retestlens.sources.schema import RAW_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA
from retestlens.sources.sinks import folder_exists, write_partitioned, write_report_pair

DAY = ("delivery",)
VERSION = ("version", "until")  # the delivery a version begins with, and the one that ends it

#: Longer histories are split over several tasks. That copies them in each of their versions, so shorter ones are left whole.
LONG_HISTORY_ROWS = 2_000_000


def received_on() -> Column:
    """The UTC date of ``received_at``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))


def changes(table: DataFrame, columns: tuple[str, ...], last: int) -> DataFrame:
    """``starts``: the deliveries from which a model's rows in ``table`` differ from those of the delivery before.

    ``table`` holds a model's stations per delivery and is small.
    """
    own = table.groupBy("model", *DAY).agg(F.sort_array(F.collect_set(F.struct(*columns))).alias("rows"))
    days = table.select("model").distinct().select("model", F.explode(F.sequence(F.lit(1), F.lit(last))).alias("delivery"))
    before = F.lag("rows").over(Window.partitionBy("model").orderBy("delivery"))
    return (
        days.join(own, ["model", *DAY], "left")
        .withColumn("same", F.col("rows").eqNullSafe(before))
        .where(~F.col("same"))
        .groupBy("model")
        .agg(F.collect_list("delivery").alias("starts"))
    )


def in_versions(events: DataFrame, unit: tuple[str, ...], changed: DataFrame, last: int) -> DataFrame:
    """The rows of each version of a unit's history.

    Most units have one version from the first delivery on. Their rows are kept
    as they are; only those of the other units are shuffled to meet their versions.
    """
    starts = (
        events.select(*unit, "model", "since")
        .distinct()
        .join(F.broadcast(changed), "model")
        .groupBy(*unit)
        .agg(F.array_sort(F.array_union(F.collect_set("since"), F.flatten(F.collect_set("starts")))).alias("starts"))
    )
    first = F.array(F.lit(1))
    changing = cut_lineage(starts.where(F.col("starts") != first))
    possible, steady = set_apart(events, changing, unit)
    possible = possible.join(changing, list(unit), "left").withColumn("starts", F.coalesce("starts", first))
    until = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.lit(last + 1)))
    versions = possible.select(*events.columns, F.inline(F.arrays_zip(F.col("starts").alias("version"), until.alias("until"))))
    return versions.where(F.col("since") <= F.col("version")).unionByName(
        steady.select("*", F.lit(1).alias("version"), F.lit(last + 1).alias("until"))
    )


def on_each_day(sums: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Totals per delivery of the sums whose versions hold then."""
    totals = [c for c in sums.columns if c not in (*VERSION, *key)]
    return (
        sums.withColumn("delivery", F.explode(F.sequence("version", F.col("until") - 1)))
        .groupBy(*DAY, *key)
        .agg(*[F.sum(c).alias(c) for c in totals])
    )


def _at_start(table: DataFrame) -> DataFrame:
    return table.withColumnRenamed("delivery", "version")


def daily_routes(events: DataFrame, last: int, top_n: int = TOP_N, min_route_length: int = MIN_ROUTE_LENGTH) -> DataFrame:
    """Each top model's route as learned after every delivery: (delivery, model, position, station)."""
    activity = events.groupBy(F.col("since").alias("version"), F.lit(last + 1).alias("until"), "model", "station").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("error_code") == rt.RETRY_CODE).alias("retests")
    )
    activity = cut_lineage(on_each_day(activity, ("model", "station")))
    top = rt.top_models(rt.model_volume(activity, scope=DAY), top_n, DAY)
    stations = cut_lineage(rt.retry_stations(activity, top, DAY))
    passes = rt.retry_station_passes(events, stations.select("model", "station").distinct())
    passes = in_versions(passes, ("model", "unit_id"), changes(stations, ("station",), last), last)
    passes = rt.retry_station_passes(passes, _at_start(stations), ("version",))
    tally = rt.position_tally(rt.unit_station_passes(passes, VERSION), VERSION)
    tally = cut_lineage(on_each_day(tally, ("model", "length", "position", "station")))
    modal = rt.modal_route_length(rt.route_length_histogram(tally, min_route_length, DAY), DAY)
    return rt.route_from_votes(rt.position_votes(tally, modal, DAY), DAY)


def daily_reports(events: DataFrame, last: int, top_n: int = TOP_N) -> DataFrame:
    """Retry and retest reports after every delivery up to ``last``, from typed log rows with ``since``."""
    route = cut_lineage(daily_routes(events, last, top_n))
    on_route = events.join(F.broadcast(route.select("model", "station").distinct()), ["model", "station"], "left_semi")
    histories = in_versions(on_route, ("unit_id",), changes(route, ("position", "station"), last), last)
    routed = routed_steps(histories, _at_start(route), scope=("version",))
    segmented = segment_frame(routed, scope=("version",), hot_unit_rows=LONG_HISTORY_ROWS)
    partials = cut_lineage(ep.retry_partials(segmented, VERSION))
    by_session = ep.dealt_by_session(partials, partials.count(), VERSION)
    reports = []
    for grain, partials in (("retry", partials), ("retest", by_session)):
        sums = rp.alarm_summary(ep.episodes(segmented, grain, VERSION, partials), scope=VERSION)
        report = rp.defect_report(rp.with_rates(on_each_day(sums, rp.SUMMARY_KEY), DAY), DAY)
        reports.append(report.select(*DAY, F.lit(grain).alias("grain"), *REPORT_COLUMNS))
    return reports[0].unionByName(reports[1])


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All reports kept so far, with ``delivered_on``; empty before the first delivery."""
    schema = T.StructType([T.StructField("delivered_on", T.DateType()), T.StructField("grain", T.StringType()), *REPORT_SCHEMA])
    rows = spark.read.schema(schema).parquet(history) if folder_exists(spark, history) else spark.createDataFrame([], schema)
    return rows.select(*schema.names)


def apply_deliveries(
    log: DataFrame,
    late: DataFrame,
    output_root: str,
    history: str,
    site: str = "north",
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    top_n: int = TOP_N,
) -> list[date]:
    """Bring both published reports up to date after each day's late rows; returns the days applied.

    The days after the last one in the table ``history`` are applied in order.
    For each, the report folders under ``output_root`` are replaced and then the
    reports are added to ``history`` under ``delivered_on``. A run that was
    stopped is so continued with the first day that is missing, and a run
    without new days changes nothing. A day has to be complete when it is applied.
    """
    spark = log.sparkSession
    done = read_history(spark, history).agg(F.max("delivered_on")).first()[0]
    late = late.withColumn("day", received_on())
    days = [r["day"] for r in late.select("day").distinct().orderBy("day").collect() if done is None or r["day"] > done]
    if not days:
        return []
    numbers = F.lit(days)
    # The few new rows are kept; the log is read where it lies.
    new = cut_lineage(new_late_rows(log, late, ("day",))).withColumn("since", F.greatest(F.array_position(numbers, F.col("day")), F.lit(1)).cast("int"))
    rows = log.select(*RAW_COLUMNS, F.lit(1).alias("since")).unionByName(new.drop("day"))
    reports = daily_reports(normalize(rows, start, end, keep=("since",)), len(days), top_n)
    staged = f"{shared_work_folder(spark, 'deliveries')}/reports"
    write_partitioned(reports.repartition("delivery"), staged, by=DAY)
    staged_rows = spark.read.schema(reports.schema).parquet(staged)
    for number, day in enumerate(days, 1):
        own = staged_rows.where(F.col("delivery") == number)
        retry, retest = (own.where(F.col("grain") == grain).select(*REPORT_COLUMNS) for grain in ("retry", "retest"))
        write_report_pair(retry, retest, output_root, site, start, end)
        write_partitioned(own.select(F.lit(day).alias("delivered_on"), "grain", *REPORT_COLUMNS), history, by=("delivered_on",))
    return days
