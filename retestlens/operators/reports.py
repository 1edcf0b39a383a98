"""Defect reports: how often a failure reproduces, what retries cost, and the clean baseline.

Episodes are summarised per (model, test name, station, first defect item).
Groups whose item is the station code are the station's clean baseline; every
other non-NULL item is a defect row, joined to the baseline rows of its
(model, station). Both sides come from one summary aggregate, whose size is
bounded by models x test names x stations x items, not by the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retestlens.functions.columns import ratio_2dp
from retestlens.sources.schema import REPORT_COLUMNS

SUMMARY_KEY = ("model", "test_name", "station", "first_fail_item")
CLASSES = (("true", "true_alarm"), ("false", "false_alarm"), ("none", "no_alarm"))

SUMMARY_COLUMNS = (
    "model",
    "test_name",
    "station",
    "first_fail_item",
    "true_alarm_episodes",
    "false_alarm_episodes",
    "no_alarm_episodes",
    "true_alarm_attempts",
    "false_alarm_attempts",
    "no_alarm_attempts",
    "true_alarm_duration",
    "false_alarm_duration",
    "no_alarm_duration",
    "fixture_changes",
    "true_alarm_avg_duration",
    "false_alarm_avg_duration",
    "no_alarm_avg_duration",
    "reproduction_rate",
)

BASELINE_COLUMNS = ("no_alarm_episodes", "no_alarm_attempts", "no_alarm_duration", "no_alarm_avg_duration")


def alarm_summary(episodes: DataFrame, null_item: str | None = None, scope: Sequence[str] = ()) -> DataFrame:
    """Per-class episode, attempt and duration totals per summary key.

    With ``null_item`` set, a missing first item is replaced by that label
    before grouping.
    """
    if null_item is not None:
        episodes = episodes.withColumn("first_fail_item", F.coalesce("first_fail_item", F.lit(null_item)))
    aggs = []
    for value, name in CLASSES:
        hit = F.col("alarm") == value
        aggs += [
            F.count_if(hit).alias(f"{name}_episodes"),
            F.coalesce(F.sum(F.when(hit, F.col("attempts"))), F.lit(0)).cast("long").alias(f"{name}_attempts"),
            F.coalesce(F.sum(F.when(hit, F.col("duration"))), F.lit(0.0)).alias(f"{name}_duration"),
        ]
    aggs.append(F.count_if(F.col("fixture_changed")).alias("fixture_changes"))
    return with_rates(episodes.groupBy(*scope, *SUMMARY_KEY).agg(*aggs), scope)


def with_rates(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Average durations and the reproduction rate, from the totals in ``summary``."""
    for _, name in CLASSES:
        summary = summary.withColumn(f"{name}_avg_duration", ratio_2dp(f"{name}_duration", f"{name}_attempts"))
    summary = summary.withColumn(
        "reproduction_rate",
        ratio_2dp("true_alarm_episodes", F.col("true_alarm_episodes") + F.col("false_alarm_episodes")),
    )
    return summary.select(*scope, *SUMMARY_COLUMNS)


def station_baseline(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Clean-pass baseline rows: summary groups whose first item is the station code."""
    return summary.where(F.col("first_fail_item") == F.col("station")).select(
        *scope, "model", "test_name", "station", *BASELINE_COLUMNS
    )


def defect_report(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Defect rows with the baseline of their (model, station); NULL baseline when none.

    A defect row meets every baseline row of its (model, station), so several
    test names at one station repeat it. Instead of joining the summary to
    itself, each (model, station) window gathers its baseline rows - one per
    test name - and defect rows unnest them.
    """
    is_base = F.col("first_fail_item") == F.col("station")
    baselines = F.collect_list(F.when(is_base, F.struct(*BASELINE_COLUMNS))).over(
        Window.partitionBy(*scope, "model", "station")
    )
    with_base = summary.withColumn("_baselines", baselines)
    defects = with_base.where(F.col("first_fail_item") != F.col("station")).drop(*BASELINE_COLUMNS)
    return defects.select("*", F.explode_outer("_baselines").alias("_b")).select(
        *scope, *[F.col(f"_b.{c}").alias(c) if c in BASELINE_COLUMNS else F.col(c) for c in REPORT_COLUMNS]
    )


def report(episodes: DataFrame, null_item: str | None = None, scope: Sequence[str] = ()) -> DataFrame:
    """The full report from classified episodes."""
    return defect_report(alarm_summary(episodes, null_item, scope), scope)


def ranked_report(rep: DataFrame) -> DataFrame:
    """Report rows sorted by model, test name and reproduction rate, all descending, NULLs last."""
    return rep.orderBy(
        F.desc_nulls_last("model"), F.desc_nulls_last("test_name"), F.desc_nulls_last("reproduction_rate")
    )


# Check SQL (DuckDB) for the summaries and reports; extends the episode CTEs.
def _ratio_sql(num: str, den: str) -> str:
    """Half-up rounding of the double quotient to 2 places, as Spark rounds it; 0 when undefined."""
    return f"coalesce(CAST(round(CAST({num} / NULLIF({den}, 0) AS DECIMAL(38, 12)), 2) AS DOUBLE), 0.0)"


def summary_cte(name: str, source: str, item: str = "first_fail_item") -> str:
    cols = []
    for value, prefix in CLASSES:
        cols += [
            f"count(*) FILTER (WHERE alarm = '{value}')::BIGINT AS {prefix}_episodes",
            f"coalesce(sum(attempts) FILTER (WHERE alarm = '{value}'), 0)::BIGINT AS {prefix}_attempts",
            f"coalesce(sum(duration) FILTER (WHERE alarm = '{value}'), 0)::DOUBLE AS {prefix}_duration",
        ]
    body = ",\n           ".join(cols)
    return f"""
{name}_sums AS (
    SELECT model, test_name, station, {item} AS first_fail_item,
           {body},
           count(*) FILTER (WHERE fixture_changed)::BIGINT AS fixture_changes
    FROM {source}
    GROUP BY model, test_name, station, {item}
),
{name} AS (
    SELECT model, test_name, station, first_fail_item,
           true_alarm_episodes, false_alarm_episodes, no_alarm_episodes,
           true_alarm_attempts, false_alarm_attempts, no_alarm_attempts,
           true_alarm_duration, false_alarm_duration, no_alarm_duration, fixture_changes,
           {_ratio_sql("true_alarm_duration", "true_alarm_attempts")} AS true_alarm_avg_duration,
           {_ratio_sql("false_alarm_duration", "false_alarm_attempts")} AS false_alarm_avg_duration,
           {_ratio_sql("no_alarm_duration", "no_alarm_attempts")} AS no_alarm_avg_duration,
           {_ratio_sql("true_alarm_episodes", "true_alarm_episodes + false_alarm_episodes")} AS reproduction_rate
    FROM {name}_sums
)"""


def report_select(summary: str) -> str:
    return f"""SELECT d.model, d.station, d.test_name, d.first_fail_item,
       d.true_alarm_episodes, d.false_alarm_episodes, d.true_alarm_attempts, d.false_alarm_attempts,
       d.true_alarm_duration, d.false_alarm_duration, d.fixture_changes,
       d.true_alarm_avg_duration, d.false_alarm_avg_duration, d.reproduction_rate,
       b.no_alarm_episodes, b.no_alarm_attempts, b.no_alarm_duration, b.no_alarm_avg_duration
FROM {summary} d
LEFT JOIN (SELECT * FROM {summary} WHERE first_fail_item = station) b
  ON d.model = b.model AND d.station = b.station
WHERE d.first_fail_item <> d.station"""


def _report_sql(source: str, item: str = "first_fail_item") -> str:
    from retestlens.operators.episodes import episode_sql

    return episode_sql(report_select("s")).replace(
        "\nSELECT d.model", "," + summary_cte("s", source, item) + "\nSELECT d.model", 1
    )


ALARM_SUMMARY_SQL = _report_sql("retry_episodes").split("\nSELECT d.model")[0] + "\nSELECT * FROM s"
STATION_BASELINE_SQL = ALARM_SUMMARY_SQL.replace(
    "\nSELECT * FROM s",
    """
SELECT model, test_name, station, no_alarm_episodes, no_alarm_attempts, no_alarm_duration, no_alarm_avg_duration
FROM s WHERE first_fail_item = station""",
)
RETRY_REPORT_SQL = _report_sql("retry_episodes")
RETEST_REPORT_SQL = _report_sql("retest_episodes")
RETRY_REPORT_LABELLED_ITEMS_SQL = _report_sql("retry_episodes", "coalesce(first_fail_item, '0')")
RETEST_REPORT_LABELLED_ITEMS_SQL = _report_sql("retest_episodes", "coalesce(first_fail_item, '0')")
