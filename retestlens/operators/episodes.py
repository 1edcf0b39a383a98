"""Episodes: the attempts judged together, and their class.

An episode is a retry group (``retry`` grain) or a station's whole retest
session (``retest`` grain) of one unit. With n the non-NULL results, p the
PASS and f the FAIL results among them:

* ``true``  - reproduced defect: f = n and n > 1
* ``false`` - false alarm: p > 0 and f > 0
* ``none``  - clean pass: p = n and n > 0
* anything else (a lone FAIL, FAIL with ABORT, all NULL) is ``dropped``.

Episodes are built with one grouping whose aggregates are all decomposable
(counts, sums, min/max, and the minimum of the attempt's time-order key), so
Spark combines them map-side and a hot unit's thousands of attempts never
meet in one task; retest episodes are rolled up from the retry groups.
Model is deliberately not part of the episode key: a serial reused by two
models forms one episode, credited to the model of its first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retestlens.operators.segments import ORDER, ORDER_AFTER_TIME
from retestlens.sources.matching import deal_out

RETRY_KEY = ("unit_id", "station", "session_id", "retry_id")
RETEST_KEY = ("unit_id", "station", "session_id")
GRAIN_KEYS = {"retry": RETRY_KEY, "retest": RETEST_KEY}

# Values taken from the episode's first attempt.
FIRST_ATTEMPT_COLUMNS = ("model", "inspected_at", "test_name", "fail_item", "fixture", "line", "result")


def alarm_class(n, p, f):
    """The episode class from its non-NULL, PASS and FAIL result counts; NULL when dropped."""
    return (
        F.when((f == n) & (n > 1), F.lit("true"))
        .when((p > 0) & (f > 0), F.lit("false"))
        .when((p == n) & (n > 0), F.lit("none"))
    )


def retry_partials(segmented: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per retry group: the first attempt (with its order key) and the decomposable counts.

    Retest episodes are unions of retry groups, so they are rolled up from
    these rows instead of re-reading the attempts; queries that need both
    grains share one pass over the segmented history.
    """
    first = F.min(F.struct(*[F.col(c) for c in ORDER], *[F.col(c).alias(f"_{c}") for c in FIRST_ATTEMPT_COLUMNS]))
    return segmented.groupBy(*scope, *RETRY_KEY).agg(
        first.alias("_first"),
        F.count("result").alias("_n"),
        F.count_if(F.col("result") == "PASS").alias("_p"),
        F.count_if(F.col("result") == "FAIL").alias("_f"),
        F.sum("duration").alias("_d"),
        F.min("fixture").alias("_fx_lo"),
        F.max("fixture").alias("_fx_hi"),
    )


def dealt_by_session(partials: DataFrame, n_rows: int, scope: Sequence[str] = ()) -> DataFrame:
    """Stored retry-group aggregates (about ``n_rows``), dealt out so that the tasks that roll them up do not grow with the log.

    Aggregates that were not stored still lie with their unit and need no such shuffle.
    """
    return deal_out(partials, n_rows, *scope, *RETEST_KEY)


def _roll_up(partials: DataFrame, key: Sequence[str]) -> DataFrame:
    return partials.groupBy(*key).agg(
        F.min("_first").alias("_first"),
        F.sum("_n").alias("_n"),
        F.sum("_p").alias("_p"),
        F.sum("_f").alias("_f"),
        F.sum("_d").alias("_d"),
        F.min("_fx_lo").alias("_fx_lo"),
        F.max("_fx_hi").alias("_fx_hi"),
    )


def episode_frame(
    segmented: DataFrame, grain: str = "retry", scope: Sequence[str] = (), partials: DataFrame | None = None
) -> DataFrame:
    """One row per episode at ``grain``, dropped episodes included (alarm NULL)."""
    key = (*scope, *GRAIN_KEYS[grain])
    parts = partials if partials is not None else retry_partials(segmented, scope)
    agg = parts if grain == "retry" else _roll_up(parts, key)
    n = F.col("_n")
    alarm = alarm_class(n, F.col("_p"), F.col("_f"))
    return agg.select(
        *key,
        F.col("_first._model").alias("model"),
        F.col("_first._inspected_at").alias("first_at"),
        F.col("_first._test_name").alias("test_name"),
        F.when(alarm == "none", F.col("station")).otherwise(F.col("_first._fail_item")).alias("first_fail_item"),
        alarm.alias("alarm"),
        n.cast("long").alias("attempts"),
        F.coalesce(F.col("_d"), F.lit(0.0)).alias("duration"),
        (F.col("_fx_lo") != F.col("_fx_hi")).alias("fixture_changed"),
        F.col("_first._fixture").alias("first_fixture"),
        F.col("_first._line").alias("first_line"),
        F.col("_first._result").alias("first_result"),
    )


def episodes(
    segmented: DataFrame, grain: str = "retry", scope: Sequence[str] = (), partials: DataFrame | None = None
) -> DataFrame:
    """Classified episodes at ``grain`` in the published column order; dropped ones left out."""
    key = (*scope, *GRAIN_KEYS[grain])
    return episode_frame(segmented, grain, scope, partials).where(F.col("alarm").isNotNull()).select(
        *key,
        "model",
        "first_at",
        "test_name",
        "first_fail_item",
        "alarm",
        "attempts",
        "duration",
        "fixture_changed",
    )


def retry_episodes(segmented: DataFrame) -> DataFrame:
    """Classified retry groups."""
    return episodes(segmented, "retry")


def retest_episodes(segmented: DataFrame) -> DataFrame:
    """Classified station sessions."""
    return episodes(segmented, "retest")


def episode_class_counts(segmented: DataFrame) -> DataFrame:
    """Episodes and attempts per (grain, class), dropped episodes counted as 'dropped'.

    Retry groups are counted by class while they are rolled up to their
    session, so one pass over the attempts serves both grains.
    """
    groups = segmented.groupBy(*RETRY_KEY).agg(
        F.count("result").alias("_n"),
        F.count_if(F.col("result") == "PASS").alias("_p"),
        F.count_if(F.col("result") == "FAIL").alias("_f"),
    )
    groups = groups.withColumn("_class", F.coalesce(alarm_class(F.col("_n"), F.col("_p"), F.col("_f")), F.lit("dropped")))
    classes = ("true", "false", "none", "dropped")
    sessions = groups.groupBy(*RETEST_KEY).agg(
        *[F.sum(c).alias(c) for c in ("_n", "_p", "_f")],
        *[
            F.struct(
                F.lit("retry").alias("grain"),
                F.lit(c).alias("alarm"),
                F.count_if(F.col("_class") == c).alias("episodes"),
                F.coalesce(F.sum(F.when(F.col("_class") == c, F.col("_n"))), F.lit(0)).alias("attempts"),
            ).alias(f"_{c}")
            for c in classes
        ],
    )
    session = F.struct(
        F.lit("retest").alias("grain"),
        F.coalesce(alarm_class(F.col("_n"), F.col("_p"), F.col("_f")), F.lit("dropped")).alias("alarm"),
        F.lit(1).cast("long").alias("episodes"),
        F.col("_n").alias("attempts"),
    )
    return (
        sessions.select(F.inline(F.array(session, *[F.col(f"_{c}") for c in classes])))
        .where(F.col("episodes") > 0)
        .groupBy("grain", "alarm")
        .agg(F.sum("episodes").alias("episodes"), F.sum("attempts").alias("attempts"))
    )


def fixture_changed_episodes(segmented: DataFrame) -> DataFrame:
    """Retest episodes that used more than one fixture, any class, with the sorted fixtures.

    The fixture set of an episode is bounded by the fixtures on the shop floor,
    not by the number of attempts, so collecting it is safe.
    """
    key = RETEST_KEY
    agg = segmented.groupBy(*key).agg(
        F.count("result").alias("_n"),
        F.count_if(F.col("result") == "PASS").alias("_p"),
        F.count_if(F.col("result") == "FAIL").alias("_f"),
        F.array_sort(F.collect_set("fixture")).alias("fixtures"),
    )
    alarm = F.coalesce(alarm_class(F.col("_n"), F.col("_p"), F.col("_f")), F.lit("dropped"))
    return agg.where(F.size("fixtures") > 1).select(*key, alarm.alias("alarm"), "fixtures")


# Check SQL (DuckDB) for episodes, with ordered aggregates; extends the segmentation CTEs.
_FIRST_ORDER_SQL = "ORDER BY inspected_at, " + ", ".join(f"{c} NULLS FIRST" for c in ORDER_AFTER_TIME)


def episodes_cte(name: str, keys: str) -> str:
    """CTEs ``{name}_all`` (every episode, alarm NULL when dropped) and ``{name}`` (classified only)."""
    return f"""
{name}_all AS (
    SELECT {keys},
           first(model {_FIRST_ORDER_SQL}) AS model,
           first(inspected_at {_FIRST_ORDER_SQL}) AS first_at,
           first(test_name {_FIRST_ORDER_SQL}) AS test_name,
           first(fail_item {_FIRST_ORDER_SQL}) AS first_item,
           first(fixture {_FIRST_ORDER_SQL}) AS first_fixture,
           first(line {_FIRST_ORDER_SQL}) AS first_line,
           count(result)::BIGINT AS attempts,
           count(*) FILTER (WHERE result = 'PASS') AS p,
           count(*) FILTER (WHERE result = 'FAIL') AS f,
           coalesce(sum(duration), 0)::DOUBLE AS duration,
           count(DISTINCT fixture) > 1 AS fixture_changed
    FROM retry_groups_full
    GROUP BY {keys}
),
{name}_classed AS (
    SELECT *, CASE WHEN f = attempts AND attempts > 1 THEN 'true'
                   WHEN p > 0 AND f > 0 THEN 'false'
                   WHEN p = attempts AND attempts > 0 THEN 'none' END AS alarm
    FROM {name}_all
),
{name} AS (
    SELECT {keys}, model, first_at, test_name,
           CASE WHEN alarm = 'none' THEN station ELSE first_item END AS first_fail_item,
           alarm, attempts, duration, fixture_changed, first_fixture, first_line
    FROM {name}_classed WHERE alarm IS NOT NULL
)"""


EPISODE_CTES = (
    """
retry_groups_full AS (
    SELECT *, concat_ws('_', reader_ip, jig) AS fixture FROM retry_groups
),"""
    + episodes_cte("retry_episodes", "unit_id, station, session_id, retry_id")
    + ","
    + episodes_cte("retest_episodes", "unit_id, station, session_id")
)


def episode_sql(select: str) -> str:
    from retestlens.operators.normalize import NORMALIZED_EVENTS_CTE
    from retestlens.operators.route import ROUTE_CTES
    from retestlens.operators.segments import SEGMENT_CTES

    return "WITH " + ",".join([NORMALIZED_EVENTS_CTE, ROUTE_CTES, SEGMENT_CTES, EPISODE_CTES]) + "\n" + select


_EPISODE_OUT = "model, first_at, test_name, first_fail_item, alarm, attempts, duration, fixture_changed"
RETRY_EPISODES_SQL = episode_sql(
    f"SELECT unit_id, station, session_id, retry_id, {_EPISODE_OUT} FROM retry_episodes"
)
RETEST_EPISODES_SQL = episode_sql(f"SELECT unit_id, station, session_id, {_EPISODE_OUT} FROM retest_episodes")
EPISODE_CLASS_COUNTS_SQL = episode_sql(
    """SELECT 'retry' AS grain, coalesce(alarm, 'dropped') AS alarm, count(*)::BIGINT AS episodes,
       sum(attempts)::BIGINT AS attempts FROM retry_episodes_classed GROUP BY 2
UNION ALL
SELECT 'retest', coalesce(alarm, 'dropped'), count(*)::BIGINT, sum(attempts)::BIGINT
FROM retest_episodes_classed GROUP BY 2"""
)
FIXTURE_CHANGED_EPISODES_SQL = episode_sql(
    """SELECT unit_id, station, session_id, coalesce(any_value(alarm), 'dropped') AS alarm,
       list_sort(list(DISTINCT fixture)) AS fixtures
FROM retry_groups_full g
LEFT JOIN retest_episodes_classed c USING (unit_id, station, session_id)
GROUP BY unit_id, station, session_id
HAVING count(DISTINCT fixture) > 1"""
)
