"""Route learning: which stations, in which order, a model's units visit.

The route is learned from the data rather than configured. Only the highest
volume models are analysed, and only stations that ever asked for a retest
take part. Units that passed each of those stations exactly once vote for the
station they visited at each position; the station with most votes wins.

Everything here is an aggregation whose output is bounded by models x stations,
apart from the per-unit statistics, which are combined per station first, so no
window ever sees more than one row per station of a unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retestlens.operators.params import MIN_ROUTE_LENGTH, RETRY_CODE, TOP_N, VOLUME_STATION
from retestlens.sources.lineage import cut_lineage
from retestlens.sources.matching import deal_out

# Optional leading key columns (a report window, a site) that split one run into
# independent analyses; every grouping, window and join carries them.
Scope = tuple[str, ...]

# Same-second attempts are put in a fixed order by these columns, ascending with
# NULLs first, so that every position and lag is deterministic.
TIE_BREAK = ("station", "result", "error_code", "fail_item", "test_name")


def station_activity(events: DataFrame, retry_code: str = RETRY_CODE, scope: Scope = ()) -> DataFrame:
    """Attempts and retest requests per (model, station): one small aggregate feeding volume and stations.

    Its size is bounded by models x stations, so model volume and the
    retry stations both come from one scan of the log.
    """
    return events.groupBy(*scope, "model", "station").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error_code") == retry_code).alias("retests"),
    )


def model_volume(activity: DataFrame, volume_station: str = VOLUME_STATION, scope: Scope = ()) -> DataFrame:
    """Attempts at the volume station per model, whatever the result."""
    return activity.where(F.col("station") == volume_station).select(*scope, "model", "attempts")


def top_models(volume: DataFrame, top_n: int | DataFrame = TOP_N, scope: Scope = ()) -> DataFrame:
    """The ``top_n`` highest-volume models per scope, ties broken by model (NULL first).

    ``top_n`` is a number, or a frame of scope columns plus ``top_n`` giving
    each scope its own count. The volume table has one row per model, so the
    ranking window is small.
    """
    w = Window.partitionBy(*scope).orderBy(F.desc("attempts"), F.asc_nulls_first("model"))
    ranked = volume.withColumn("rank", F.row_number().over(w).cast("int"))
    if isinstance(top_n, DataFrame):
        ranked = ranked.join(F.broadcast(top_n.select(*scope, "top_n")), list(scope), "inner").where(
            F.col("rank") <= F.col("top_n")
        )
    else:
        ranked = ranked.where(F.col("rank") <= top_n)
    return ranked.select(*scope, "rank", "model", "attempts")


def retry_stations(activity: DataFrame, top: DataFrame, scope: Scope = ()) -> DataFrame:
    """Distinct (model, station) of top models that ever logged the retry code.

    ``top`` holds at most ``top_n`` rows per scope, so broadcasting it is safe.
    """
    return (
        activity.where(F.col("retests") > 0)
        .join(F.broadcast(top.select(*scope, "model")), [*scope, "model"], "left_semi")
        .select(*scope, "model", "station")
    )


def retry_station_passes(events: DataFrame, stations: DataFrame, scope: Scope = ()) -> DataFrame:
    """PASS rows at a (model, station) that retries.

    ``stations`` has at most top_n x station-codes rows per scope and is broadcast.
    """
    return events.where(F.col("result") == "PASS").join(
        F.broadcast(stations), [*scope, "model", "station"], "left_semi"
    )


def unit_station_passes(passes: DataFrame, scope: Scope = (), n_rows: int = 0) -> DataFrame:
    """One row per (model, unit, station) passed, with per-unit totals and the visit position.

    PASS rows are first combined per (model, unit, station), keeping the count
    and the earliest pass time. The unit windows then see at most one row per
    station, however often a unit was tested. ``position`` numbers a unit's
    stations by first pass time, then station code; for a unit that passed each
    station once this is exactly the order of its PASS rows, because rows of
    one unit can only tie on time and station if they are at the same station.
    Both steps are dealt out for about ``n_rows`` passes, so that neither the tasks
    that combine them nor those that order a unit's stations grow with the log.
    """
    dealt = deal_out(passes, n_rows, *scope, "model", "unit_id", "station")
    per_station = dealt.groupBy(*scope, "model", "unit_id", "station").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("inspected_at").alias("inspected_at")
    )
    unit = Window.partitionBy(*scope, "model", "unit_id")
    return deal_out(per_station, n_rows, *scope, "model", "unit_id").select(
        *scope,
        "model",
        "unit_id",
        "station",
        "inspected_at",
        F.sum("_rows").over(unit).alias("_n"),
        F.count(F.lit(1)).over(unit).alias("length"),
        F.row_number().over(unit.orderBy("inspected_at", "station")).cast("int").alias("position"),
    )


def unit_route_length(unit_stations: DataFrame, scope: Scope = ()) -> DataFrame:
    """Distinct stations each (model, unit) passed."""
    return unit_stations.where(F.col("position") == 1).select(*scope, "model", "unit_id", "length")


def position_tally(unit_stations: DataFrame, scope: Scope = ()) -> DataFrame:
    """Units per (model, length, position, station), all units and clean units apart.

    Its size is bounded by models x lengths x positions x stations, whatever the
    log size, and it is all that route learning needs: the length histogram is
    its position-1 rows, and the votes are its clean counts at modal lengths.
    """
    return unit_stations.groupBy(*scope, "model", "length", "position", "station").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("_n") == F.col("length")).alias("clean_units"),
    )


def route_length_histogram(
    tally: DataFrame, min_route_length: int = MIN_ROUTE_LENGTH, scope: Scope = ()
) -> DataFrame:
    """Units per (model, length), keeping lengths of at least ``min_route_length``.

    Every unit has exactly one first station, so its position-1 rows count each unit once.
    """
    return (
        tally.where((F.col("position") == 1) & (F.col("length") >= min_route_length))
        .groupBy(*scope, "model", "length")
        .agg(F.sum("units").alias("units"))
    )


def modal_route_length(histogram: DataFrame, scope: Scope = ()) -> DataFrame:
    """Each model's most common length(s); ties are all kept."""
    w = Window.partitionBy(*scope, "model")
    return (
        histogram.withColumn("_max", F.max("units").over(w))
        .where(F.col("units") == F.col("_max"))
        .select(*scope, "model", "length", "units")
    )


def clean_unit_passes(unit_stations: DataFrame, modal: DataFrame, scope: Scope = ()) -> DataFrame:
    """PASS rows of units whose row count and distinct station count equal a modal length.

    The modal lengths are at most models x stations rows and are broadcast.
    """
    return (
        unit_stations.where(F.col("_n") == F.col("length"))
        .join(F.broadcast(modal.select(*scope, "model", "length")), [*scope, "model", "length"], "left_semi")
        .select(*scope, "model", "unit_id", "station", "inspected_at", "position")
    )


def position_votes(tally: DataFrame, modal: DataFrame, scope: Scope = ()) -> DataFrame:
    """Clean units of a modal length per (model, position, station)."""
    return (
        tally.join(F.broadcast(modal.select(*scope, "model", "length")), [*scope, "model", "length"], "left_semi")
        .groupBy(*scope, "model", "position", "station")
        .agg(F.sum("clean_units").alias("votes"))
        .where(F.col("votes") > 0)
    )


def route_from_votes(votes: DataFrame, scope: Scope = ()) -> DataFrame:
    """The station with most votes at each (model, position); ties go to the smaller code."""
    w = Window.partitionBy(*scope, "model", "position").orderBy(F.desc("votes"), F.asc_nulls_first("station"))
    return (
        votes.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(*scope, "model", "position", "station")
    )


class RouteModel:
    """The intermediate tables of route learning, built lazily from one event frame.

    ``activity`` may be passed in when the per-(model, station) aggregate was
    already computed. :meth:`materialized` computes the tally once, so no plan
    that uses the route carries the route-learning plan inside it.
    """

    def __init__(
        self,
        events: DataFrame,
        top_n: int = TOP_N,
        volume_station: str = VOLUME_STATION,
        retry_code: str = RETRY_CODE,
        min_route_length: int = MIN_ROUTE_LENGTH,
        activity: DataFrame | None = None,
        scope: Scope = (),
    ):
        sc = self.scope = tuple(scope)
        self.min_route_length = min_route_length
        self.activity = activity if activity is not None else station_activity(events, retry_code, sc)
        self.volume = model_volume(self.activity, volume_station, sc)
        self.top = top_models(self.volume, top_n, sc)
        self.stations = retry_stations(self.activity, self.top, sc)
        self.passes = retry_station_passes(events, self.stations, sc)
        self.unit_stations = unit_station_passes(self.passes, sc)
        self.lengths = unit_route_length(self.unit_stations, sc)
        self._from_tally(position_tally(self.unit_stations, sc))

    def _from_tally(self, tally: DataFrame) -> None:
        sc = self.scope
        self.tally = tally
        self.histogram = route_length_histogram(tally, self.min_route_length, sc)
        self.modal = modal_route_length(self.histogram, sc)
        self.votes = position_votes(tally, self.modal, sc)
        self.route = route_from_votes(self.votes, sc)

    @property
    def clean_passes(self) -> DataFrame:
        return clean_unit_passes(self.unit_stations, self.modal, self.scope)

    def materialized(self) -> "RouteModel":
        """Write the tally to the shared checkpoint folder and rebuild the small tables from it.

        The station activity says how many attempts there are to deal out, so it should be computed already.
        """
        sc = self.scope
        at_stations = self.activity.join(F.broadcast(self.stations), [*sc, "model", "station"], "left_semi")
        n_rows = at_stations.agg(F.coalesce(F.sum("attempts"), F.lit(0))).first()[0]
        self.unit_stations = unit_station_passes(self.passes, sc, n_rows)
        self._from_tally(cut_lineage(position_tally(self.unit_stations, sc)))
        return self


def infer_route(events: DataFrame, **params) -> DataFrame:
    """Learn each top model's station order: rows (model, position, station)."""
    return RouteModel(events, **params).route


def route_listing(route: DataFrame, modal: DataFrame) -> DataFrame:
    """The route in reading order with each model's modal length (smallest on ties)."""
    shortest = modal.groupBy("model").agg(F.min("length").alias("route_length"))
    return (
        route.join(F.broadcast(shortest), "model", "left")
        .select("model", "position", "station", "route_length")
        .orderBy("model", "position")
    )


# Check SQL (DuckDB) for route learning, written with windows over rows; extends the events CTE.
ROUTE_CTES = """
model_volume AS (
    SELECT model, count(*)::BIGINT AS attempts FROM events WHERE station = 'TOP42' GROUP BY model
),
top_models AS (
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY attempts DESC, model ASC NULLS FIRST) AS INTEGER) AS rank, model, attempts
        FROM model_volume
    ) WHERE rank <= 5
),
retry_stations AS (
    SELECT DISTINCT model, station FROM events
    WHERE error_code = 'E034' AND model IN (SELECT model FROM top_models WHERE model IS NOT NULL)
),
passes AS (
    SELECT e.* FROM events e
    WHERE e.result = 'PASS'
      AND EXISTS (SELECT 1 FROM retry_stations r WHERE r.model = e.model AND r.station = e.station)
),
unit_route_length AS (
    SELECT model, unit_id, count(DISTINCT station)::BIGINT AS length FROM passes GROUP BY model, unit_id
),
route_length_histogram AS (
    SELECT model, length, count(*)::BIGINT AS units FROM unit_route_length WHERE length > 5 GROUP BY model, length
),
modal_route_length AS (
    SELECT model, length, units FROM (
        SELECT *, max(units) OVER (PARTITION BY model) AS top FROM route_length_histogram
    ) WHERE units = top
),
clean_unit_passes AS (
    SELECT model, unit_id, station, inspected_at,
           CAST(row_number() OVER (PARTITION BY model, unit_id ORDER BY inspected_at, station NULLS FIRST,
                result NULLS FIRST, error_code NULLS FIRST, fail_item NULLS FIRST, test_name NULLS FIRST) AS INTEGER) AS position
    FROM (
        SELECT p.*, count(*) OVER (PARTITION BY p.model, p.unit_id) AS n
        FROM passes p
    ) p
    JOIN unit_route_length u USING (model, unit_id)
    WHERE p.n = u.length AND EXISTS (SELECT 1 FROM modal_route_length m WHERE m.model = p.model AND m.length = p.n)
),
position_votes AS (
    SELECT model, position, station, count(*)::BIGINT AS votes FROM clean_unit_passes GROUP BY model, position, station
),
infer_route AS (
    SELECT model, position, station FROM (
        SELECT *, row_number() OVER (PARTITION BY model, position ORDER BY votes DESC, station ASC NULLS FIRST) AS r
        FROM position_votes
    ) WHERE r = 1
)"""


def _route_sql(select: str) -> str:
    from retestlens.operators.normalize import NORMALIZED_EVENTS_CTE

    return "WITH " + NORMALIZED_EVENTS_CTE + "," + ROUTE_CTES + "\n" + select


MODEL_VOLUME_SQL = _route_sql("SELECT * FROM model_volume")
TOP_MODELS_SQL = _route_sql("SELECT * FROM top_models")
RETRY_STATIONS_SQL = _route_sql("SELECT * FROM retry_stations")
UNIT_ROUTE_LENGTH_SQL = _route_sql("SELECT * FROM unit_route_length")
ROUTE_LENGTH_HISTOGRAM_SQL = _route_sql("SELECT * FROM route_length_histogram")
MODAL_ROUTE_LENGTH_SQL = _route_sql("SELECT * FROM modal_route_length")
CLEAN_UNIT_PASSES_SQL = _route_sql("SELECT * FROM clean_unit_passes")
POSITION_VOTES_SQL = _route_sql("SELECT * FROM position_votes")
INFER_ROUTE_SQL = _route_sql("SELECT * FROM infer_route")
ROUTE_LISTING_SQL = _route_sql(
    """SELECT r.model, r.position, r.station, m.route_length
FROM infer_route r LEFT JOIN (SELECT model, min(length) AS route_length FROM modal_route_length GROUP BY model) m
USING (model) ORDER BY r.model, r.position"""
)
