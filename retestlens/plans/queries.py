"""Named queries over a folder of tables.

Every function takes a ``SparkSession`` and the folder that holds the tables as
``{name}.parquet`` (``inspection_log``, ``late_attempts``, ``line_info``,
``report_windows``, ``error_code_info``) and returns a lazy ``DataFrame`` with
the default parameters. They are thin: the work lives in ``retestlens.operators``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retestlens.operators import analytics as an
from retestlens.operators import diagnostics as dg
from retestlens.operators import episodes as ep
from retestlens.operators import itemsets
from retestlens.operators import reports as rp
from retestlens.operators import segments as sg
from retestlens.operators import shopfloor as sf
from retestlens.operators import tracking as tr
from retestlens.operators.normalize import normalize, row_count as count_rows
from retestlens.operators.route import route_listing as listing
from retestlens.plans import deliveries, jobs
from retestlens.plans.pipeline import Analysis
from retestlens.sources import ingest, late, readers, sinks
from retestlens.sources.lineage import cut_lineage, shared_work_folder
from retestlens.sources.readers import read_late_attempts, read_raw_log, read_table, table_path


def raw_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw log under its fixed 13-column schema."""
    return read_raw_log(spark, table_path(root, "inspection_log"))


def analysis(spark: SparkSession, root: str, **params) -> Analysis:
    """The whole retest analysis over the folder's raw log, built lazily."""
    return Analysis(raw_log(spark, root), **params)


def normalize_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed log rows in the default window, blank units and bad times removed."""
    return normalize(raw_log(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows loaded and rows left after normalisation."""
    return count_rows(raw_log(spark, root))


def model_volume(spark: SparkSession, root: str) -> DataFrame:
    """Attempts per model at the volume station, the production estimate."""
    return analysis(spark, root).learned.volume


def top_models(spark: SparkSession, root: str) -> DataFrame:
    """The highest-volume models, ranked."""
    return analysis(spark, root).learned.top


def retry_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations of the top models that ever asked for a retest."""
    return analysis(spark, root).learned.stations


def unit_route_length(spark: SparkSession, root: str) -> DataFrame:
    """Distinct retry stations each unit of a top model passed."""
    return analysis(spark, root).learned.lengths


def route_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Units per route length per model, for lengths long enough to be a route."""
    return analysis(spark, root).learned.histogram


def modal_route_length(spark: SparkSession, root: str) -> DataFrame:
    """Each model's most common route length, ties kept."""
    return analysis(spark, root).learned.modal


def clean_unit_passes(spark: SparkSession, root: str) -> DataFrame:
    """Numbered PASS rows of units that passed each retry station once; the route votes."""
    return analysis(spark, root).learned.clean_passes


def position_votes(spark: SparkSession, root: str) -> DataFrame:
    """Clean units per model, route position and station."""
    return analysis(spark, root).learned.votes


def infer_route(spark: SparkSession, root: str) -> DataFrame:
    """The learned station order of each top model."""
    return analysis(spark, root).route


def route_listing(spark: SparkSession, root: str) -> DataFrame:
    """The learned routes in reading order with their modal length."""
    learned = analysis(spark, root).learned
    return listing(learned.route, learned.modal)


def routed_steps(spark: SparkSession, root: str) -> DataFrame:
    """Attempts with their route position and step."""
    return analysis(spark, root).routed.select(
        "inspected_at", "unit_id", "model", "station", "result", "error_code", "position", "step"
    )


def attempt_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Attempts with the unit's previous step and the wait since its previous attempt."""
    return sg.attempt_gaps(analysis(spark, root).segmented)


def retest_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Attempts with their retest session."""
    return sg.retest_sessions(analysis(spark, root).segmented)


def retry_groups(spark: SparkSession, root: str) -> DataFrame:
    """Attempts with the previous error code of their visit and their retry group."""
    return sg.retry_groups(analysis(spark, root).segmented)


def segment_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The segmented attempt table both reports are built from."""
    return sg.segment_attempts(analysis(spark, root).segmented)


def retry_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Classified retry groups."""
    return analysis(spark, root).episodes("retry")


def retest_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Classified station sessions."""
    return analysis(spark, root).episodes("retest")


def episode_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Episodes and attempts per class at both grains, dropped ones included."""
    return ep.episode_class_counts(analysis(spark, root).segmented)


def fixture_changed_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Station sessions that used more than one fixture, with the fixtures."""
    return ep.fixture_changed_episodes(analysis(spark, root).segmented)


def alarm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-class retry-episode totals per model, test, station and first item."""
    return analysis(spark, root).summary("retry")


def station_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each station's clean-pass baseline."""
    return rp.station_baseline(analysis(spark, root).summary("retry"))


def retry_report(spark: SparkSession, root: str) -> DataFrame:
    """How often a retry reproduces each defect item, what it costs, and the station baseline."""
    return analysis(spark, root).report("retry")


def retest_report(spark: SparkSession, root: str) -> DataFrame:
    """How often a retest session reproduces each defect item, with the station baseline."""
    return analysis(spark, root).report("retest")


def retry_report_labelled_items(spark: SparkSession, root: str) -> DataFrame:
    """The retry report with missing first items kept under the label '0'."""
    return analysis(spark, root).report("retry", null_item="0")


def retest_report_labelled_items(spark: SparkSession, root: str) -> DataFrame:
    """The retest report with missing first items kept under the label '0'."""
    return analysis(spark, root).report("retest", null_item="0")


def ranked_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """The retry report sorted for reading, worst reproducing items first."""
    return rp.ranked_report(analysis(spark, root).report("retry"))


# Diagnostics.


def station_volume(spark: SparkSession, root: str) -> DataFrame:
    """Attempts per model, test and station of the top models, busiest first."""
    a = analysis(spark, root)
    return dg.station_volume(a.events, a.learned.top)


def error_code_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct error codes as written, with row counts."""
    return dg.error_code_list(normalize(raw_log(spark, root)))


def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Feed defects per load date."""
    return dg.quality_profile(raw_log(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows delivered more than once."""
    return dg.duplicate_rows(raw_log(spark, root))


def late_loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded under a later date than the day they were inspected."""
    return dg.late_loaded_rows(raw_log(spark, root))


def unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    """Lines and error codes missing from the lookup tables."""
    return dg.unknown_codes(
        raw_log(spark, root),
        read_table(spark, table_path(root, "line_info")),
        read_table(spark, table_path(root, "error_code_info")),
    )


def shared_unit_ids(spark: SparkSession, root: str) -> DataFrame:
    """Serials logged under more than one model."""
    return dg.shared_unit_ids(normalize(raw_log(spark, root)))


def test_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose test program name changed or varies."""
    return dg.test_name_changes(normalize(raw_log(spark, root)))


def golden_unit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Units tested far more often than a route allows, and their share of the log."""
    return dg.golden_unit_activity(normalize(raw_log(spark, root)))


def error_history(spark: SparkSession, root: str) -> DataFrame:
    """The ordered error codes of each station visit."""
    return dg.error_history(analysis(spark, root).segmented)


def units_with_retest(spark: SparkSession, root: str) -> DataFrame:
    """Whole histories of units retested in a later session."""
    return dg.units_with_retest(analysis(spark, root).segmented)


def units_with_repeat(spark: SparkSession, root: str) -> DataFrame:
    """Whole histories of units that retried or were retested."""
    return dg.units_with_repeat(analysis(spark, root).segmented)


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """The first segmented rows by model, unit and time, for a person to check."""
    return dg.audit_trail(analysis(spark, root).segmented)


# Sources, sinks and jobs.


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that cannot enter the analysis, with the reason."""
    return ingest.rejected_rows(raw_log(spark, root))


def ingest_log(spark: SparkSession, root: str) -> DataFrame:
    """Loads the raw log into a typed table by load date (and a quarantine); returns the table."""
    work = shared_work_folder(spark, "ingest")
    ingest.ingest_log(spark, table_path(root, "inspection_log"), f"{work}/log", f"{work}/quarantine")
    return ingest.read_log_table(spark, f"{work}/log")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Late deliveries with their arrival time."""
    return read_late_attempts(spark, table_path(root, "late_attempts"))


def late_arrival_merge(spark: SparkSession, root: str) -> DataFrame:
    """Appends new late rows to a raw log table; returns the merged table."""
    work = shared_work_folder(spark, "late-merge")
    ingest.stage_raw_log(spark, table_path(root, "inspection_log"), f"{work}/log")
    late.merge_late_into_table(spark, f"{work}/log", late_rows(spark, root))
    return ingest.read_raw_table(spark, f"{work}/log")


def report_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the report job into a fresh output folder; returns both reports."""
    work = shared_work_folder(spark, "reports")
    return jobs.report_job(spark, table_path(root, "inspection_log"), f"{work}/output")


def late_rerun_reports(spark: SparkSession, root: str) -> DataFrame:
    """Runs the report job over the log merged with late rows; returns both reports."""
    work = shared_work_folder(spark, "late-reports")
    merged = late.late_arrival_merge(raw_log(spark, root), late_rows(spark, root), keep=True)
    return jobs.report_job(spark, "", f"{work}/output", raw=merged)


def window_reports(spark: SparkSession, root: str) -> DataFrame:
    """The retry report of every requested site and period, in one pass, also written as a folder each."""
    windows = read_table(spark, table_path(root, "report_windows"))
    report = cut_lineage(jobs.window_reports(raw_log(spark, root), read_table(spark, table_path(root, "line_info")), windows))
    jobs.write_window_reports(report, windows, f"{shared_work_folder(spark, 'window-reports')}/output")
    return report


def site_retest_reports(spark: SparkSession, root: str) -> DataFrame:
    """The retest report of each factory site, in one pass."""
    return jobs.site_retest_reports(raw_log(spark, root), read_table(spark, table_path(root, "line_info")))


def pruned_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of a load-date range (and optionally some stations)."""
    return readers.pruned_load(spark, table_path(root, "inspection_log"))


def period_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the report job over a range of load dates; returns both reports."""
    output = f"{shared_work_folder(spark, 'period-reports')}/output"
    return jobs.report_job(spark, table_path(root, "inspection_log"), output, load_dates=(20250705, 20250810))


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Defect items whose counts changed in the reports once late rows were merged."""
    log = raw_log(spark, root)
    merged = late.late_arrival_merge(log, late_rows(spark, root), keep=True)
    return jobs.report_revisions(jobs.both_reports(log), jobs.both_reports(merged))


def incremental_reports(spark: SparkSession, root: str) -> DataFrame:
    """Applies each day's late rows to both reports in turn; returns what they said on every such day."""
    work = shared_work_folder(spark, "delivery-reports")
    deliveries.apply_deliveries(raw_log(spark, root), late_rows(spark, root), f"{work}/output", f"{work}/history")
    return deliveries.read_history(spark, f"{work}/history")


def _export_order() -> list[Column]:
    return [F.desc_nulls_last(c) for c in ("model", "test_name", "reproduction_rate")]


def single_file_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the retry report as one sorted CSV file; returns the sorted report."""
    rep = cut_lineage(analysis(spark, root).report("retry"))
    sinks.export_single_csv(rep, shared_work_folder(spark, "export"), _export_order())
    return rep.orderBy(*_export_order())


def retest_file_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the retest report as one sorted CSV file; returns the report."""
    rep = cut_lineage(analysis(spark, root).report("retest"))
    sinks.export_single_csv(rep, shared_work_folder(spark, "retest-export"), _export_order())
    return rep


def retry_report_given_route(spark: SparkSession, root: str) -> DataFrame:
    """The retry report over a supplied route (here the learned one)."""
    a = analysis(spark, root)
    return analysis(spark, root, route=a.learned.route).report("retry")


def retest_report_given_route(spark: SparkSession, root: str) -> DataFrame:
    """The retest report over a supplied route (here the learned one)."""
    a = analysis(spark, root)
    return analysis(spark, root, route=a.learned.route).report("retest")


# Analyses.


def defect_item_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Each station's single defect items, ranked by the units they fail."""
    return sf.defect_item_pareto(normalize(raw_log(spark, root)))


def fixture_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures that failed several different units in a row."""
    return sf.fixture_failure_streaks(normalize(raw_log(spark, root)))


def station_flow(spark: SparkSession, root: str) -> DataFrame:
    """Moves of units from station to station and their waits."""
    return sf.station_flow(normalize(raw_log(spark, root)))


def station_skip_savings(spark: SparkSession, root: str) -> DataFrame:
    """Test time that the agreed retest skips would have saved per station, and what they would have sent to repair."""
    return sf.station_skip_savings(analysis(spark, root).segmented, read_table(spark, table_path(root, "skip_rules")))


def reproduction_by_excess(spark: SparkSession, root: str) -> DataFrame:
    """How often failures reproduce by how far the reading missed its limits."""
    return sf.reproduction_by_excess(analysis(spark, root).episodes("retest"), read_table(spark, table_path(root, "readings")))


def first_pass_yield(spark: SparkSession, root: str) -> DataFrame:
    """Share of units per model and station that passed at the first attempt."""
    return an.first_pass_yield(normalize(raw_log(spark, root)))


def fixture_false_alarms(spark: SparkSession, root: str) -> DataFrame:
    """True and false alarms per station and fixture."""
    return an.fixture_false_alarms(analysis(spark, root).episode_frame("retry"))


def daily_alarm_trend(spark: SparkSession, root: str) -> DataFrame:
    """Retry episodes of each class per day, model and station."""
    return an.daily_alarm_trend(analysis(spark, root).episodes("retry"))


def retry_time_cost(spark: SparkSession, root: str) -> DataFrame:
    """Test time of retries that ended in a pass, and its share."""
    return an.retry_time_cost(analysis(spark, root).episodes("retry"))


def top_reproducing_items(spark: SparkSession, root: str) -> DataFrame:
    """The most often reproduced defect items of each station."""
    return an.top_reproducing_items(analysis(spark, root).report("retry"))


def line_alarm_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Reproduction rates per site, line and station."""
    return an.line_alarm_comparison(
        analysis(spark, root).episode_frame("retry"), read_table(spark, table_path(root, "line_info"))
    )


def unit_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's time on the line, attempts, sessions and retries."""
    return an.unit_cycle_time(analysis(spark, root).segmented)


def route_deviations(spark: SparkSession, root: str) -> DataFrame:
    """Units whose first pass broke the learned station order."""
    return an.route_deviations(analysis(spark, root).segmented)


def attempts_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many attempts retry episodes take, per station and class."""
    return an.attempts_histogram(analysis(spark, root).episodes("retry"))


def hourly_station_load(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, busy time and fixtures in use per station and hour of day."""
    return an.hourly_station_load(normalize(raw_log(spark, root)))


def approx_units(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct units per day, model and station."""
    return an.approx_units(normalize(raw_log(spark, root)))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile test time per station and test."""
    return an.approx_duration_quantiles(normalize(raw_log(spark, root)))


def sampled_unit_histories(spark: SparkSession, root: str) -> DataFrame:
    """Whole histories of a random sample of units."""
    return an.sampled_unit_histories(analysis(spark, root).segmented)


def multi_window_rates(spark: SparkSession, root: str) -> DataFrame:
    """Reproduction rates of items seen in several report periods."""
    return an.multi_window_rates(window_reports(spark, root))


def reproduction_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Predicted chance that a first failure reproduces on retry, for held-out episodes."""
    return an.reproduction_predictor(analysis(spark, root).episode_frame("retry"))


def skip_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Whether retries or retests of each defect item can be skipped."""
    a = analysis(spark, root)
    a.store_partials()  # both grains start from them
    both = a.summary("retry").withColumn("grain", F.lit("retry")).unionByName(
        a.summary("retest").withColumn("grain", F.lit("retest"))
    )
    return an.skip_recommendation(both)


def fixture_weekly_false_alarms(spark: SparkSession, root: str) -> DataFrame:
    """True and false alarms per station, fixture and week."""
    return an.fixture_weekly_false_alarms(analysis(spark, root).episode_frame("retry"))


def golden_unit_stability(spark: SparkSession, root: str) -> DataFrame:
    """Daily results of reference units per station."""
    return an.golden_unit_stability(normalize(raw_log(spark, root)))


def unlogged_failures(spark: SparkSession, root: str) -> DataFrame:
    """Measured failures without a log row, placed after the unit's last known attempt."""
    return tr.unlogged_failures(raw_log(spark, root), late_rows(spark, root), read_table(spark, table_path(root, "readings")))


def route_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Stations missed and visits too many of each unit, against its model's learned route."""
    a = analysis(spark, root)
    return tr.route_alignment(a.events, a.route)


def time_to_return(spark: SparkSession, root: str) -> DataFrame:
    """How long failed units stay away, per station, counting those not back yet."""
    return tr.time_to_return(normalize(raw_log(spark, root)))


def repair_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of units that left a station failed, per defect item."""
    return tr.repair_outcomes(analysis(spark, root).segmented)


def same_defect_exits(spark: SparkSession, root: str) -> DataFrame:
    """How often units leave with the same defect item despite retries or retests."""
    return tr.same_defect_exits(analysis(spark, root).segmented)


def items_failing_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of defect items that fail on the same units more or less often than chance explains."""
    return itemsets.items_failing_together(normalize(raw_log(spark, root)))
