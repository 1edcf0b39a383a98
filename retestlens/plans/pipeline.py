"""The retest analysis as one lazily built plan.

``Analysis`` wires the steps together: normalise the log, learn the routes
(or take a supplied one), segment every unit's history, classify episodes and
summarise them. Small tables (the route, the busiest units) are measured while
a plan is built; everything else waits until a caller acts on a frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retestlens.operators import episodes as ep
from retestlens.operators import reports as rp
from retestlens.operators.normalize import normalize
from retestlens.operators.params import (
    DEFAULT_END,
    DEFAULT_START,
    GAP_SECONDS,
    LINKED_STATIONS,
    MIN_ROUTE_LENGTH,
    RETRY_CODE,
    TOP_N,
    VOLUME_STATION,
)
from retestlens.operators.route import RouteModel
from retestlens.operators.profile import LogProfile, profile_log
from retestlens.operators.segments import HOT_UNIT_ROWS, measure_units, routed_steps, segment_frame
from retestlens.sources.lineage import cut_lineage
from retestlens.sources.schema import REPORT_COLUMNS


class Analysis:
    """Every intermediate table of the retest analysis over one raw log."""

    def __init__(
        self,
        raw: DataFrame,
        start: str | None = DEFAULT_START,
        end: str | None = DEFAULT_END,
        top_n: int = TOP_N,
        volume_station: str = VOLUME_STATION,
        retry_code: str = RETRY_CODE,
        min_route_length: int = MIN_ROUTE_LENGTH,
        linked_stations: Sequence[str] = LINKED_STATIONS,
        gap_seconds: int = GAP_SECONDS,
        route: DataFrame | None = None,
        hot_unit_rows: int = HOT_UNIT_ROWS,
        events: DataFrame | None = None,
        scope: Sequence[str] = (),
    ):
        self.events = events if events is not None else normalize(raw, start, end)
        self.top_n = top_n
        self.volume_station = volume_station
        self.retry_code = retry_code
        self.min_route_length = min_route_length
        self.linked_stations = tuple(linked_stations)
        self.gap_seconds = gap_seconds
        self.hot_unit_rows = hot_unit_rows
        self.given_route = route
        self.scope = tuple(scope)

    @cached_property
    def learned(self) -> RouteModel:
        """Route learning as one lazy plan (no job runs until it is used)."""
        return RouteModel(
            self.events, self.top_n, self.volume_station, self.retry_code, self.min_route_length, scope=self.scope
        )

    @cached_property
    def profile(self) -> LogProfile:
        """Station activity and hot units, measured in one scan."""
        return profile_log(self.events, self.retry_code, self.hot_unit_rows, self.scope)

    @cached_property
    def route(self) -> DataFrame:
        """The route in use, supplied or learned, computed once so that no query that joins it carries its plan."""
        if self.given_route is not None:
            return cut_lineage(self.given_route)
        model = RouteModel(
            self.events,
            self.top_n,
            self.volume_station,
            self.retry_code,
            self.min_route_length,
            activity=self.profile.activity,
            scope=self.scope,
        ).materialized()
        return cut_lineage(model.route)

    @cached_property
    def routed(self) -> DataFrame:
        return routed_steps(self.events, self.route, self.linked_stations, scope=self.scope)

    @cached_property
    def unit_sizes(self) -> tuple[int, list[str]]:
        """How many attempts lie on the route, and the units with too many of them for one task."""
        if self.given_route is not None:
            return measure_units(self.routed, self.hot_unit_rows)
        on_route = self.profile.activity.join(F.broadcast(self.route), [*self.scope, "model", "station"])
        return on_route.agg(F.coalesce(F.sum("attempts"), F.lit(0))).first()[0], self.profile.hot_units

    @cached_property
    def hot_units(self) -> list[str]:
        return self.unit_sizes[1]

    @cached_property
    def segmented(self) -> DataFrame:
        n_rows, hot = self.unit_sizes
        return segment_frame(self.routed, self.gap_seconds, self.retry_code, hot, self.scope, self.hot_unit_rows, n_rows)

    @cached_property
    def partials(self) -> DataFrame:
        """Retry-group aggregates both episode grains are built from."""
        return ep.retry_partials(self.segmented, self.scope)

    @cached_property
    def session_partials(self) -> DataFrame:
        """The same aggregates, as retest episodes are rolled up from them."""
        return self.partials

    def store_partials(self) -> None:
        """Compute the retry-group aggregates once, for queries that need both grains.

        They are cut from their lineage in the shared checkpoint folder, so a lost
        executor recomputes from there, not from the raw log.
        """
        self.partials = cut_lineage(self.partials)
        self.session_partials = ep.dealt_by_session(self.partials, self.unit_sizes[0], self.scope)

    def _partials_of(self, grain: str) -> DataFrame:
        return self.partials if grain == "retry" else self.session_partials

    def episode_frame(self, grain: str = "retry") -> DataFrame:
        """Every episode, dropped ones included, with first-attempt fixture, line and result."""
        return ep.episode_frame(self.segmented, grain, self.scope, self._partials_of(grain))

    def episodes(self, grain: str = "retry") -> DataFrame:
        return ep.episodes(self.segmented, grain, self.scope, self._partials_of(grain))

    def summary(self, grain: str = "retry", null_item: str | None = None) -> DataFrame:
        return rp.alarm_summary(self.episodes(grain), null_item, self.scope)

    def report(self, grain: str = "retry", null_item: str | None = None) -> DataFrame:
        return rp.report(self.episodes(grain), null_item, self.scope)

    def both_reports(self) -> DataFrame:
        """Retry and retest reports stacked, tagged by ``grain``.

        The segmentation below both is one subtree, so Spark reuses its
        shuffles instead of segmenting twice.
        """
        parts = [
            self.report(g).select(*self.scope, F.lit(g).alias("grain"), *REPORT_COLUMNS)
            for g in ("retry", "retest")
        ]
        return parts[0].unionByName(parts[1])
