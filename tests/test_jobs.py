"""Jobs that write: layout of their outputs, reruns, and the one-pass window reports."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retestlens.operators.normalize import accepted, typed_projection
from retestlens.plans import jobs
from retestlens.plans.pipeline import Analysis
from retestlens.sources import ingest, late
from retestlens.sources.readers import read_late_attempts, read_raw_log, read_table, rows_source, table_path
from retestlens.sources.schema import EVENT_COLUMNS, REPORT_COLUMNS
from retestlens.sources.sinks import export_single_csv
from tests.compare import spark_rows
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="retestlens-test-")


def test_window_reports_equal_one_analysis_per_window(spark):
    raw = read_raw_log(spark, table_path(SMALL, "inspection_log"))
    lines = read_table(spark, table_path(SMALL, "line_info"))
    windows = read_table(spark, table_path(SMALL, "report_windows"))
    together = jobs.window_reports(raw, lines, windows)
    expected = []
    site_of = {r["line"]: r["site"] for r in lines.collect()}
    for w in windows.collect():
        site_lines = [line for line, site in site_of.items() if site == w["site"]]
        rows = raw.where(F.col("line").isin(site_lines))
        a = Analysis(rows, start=w["start_at"].strftime("%Y-%m-%d %H:%M:%S"), end=w["end_at"].strftime("%Y-%m-%d %H:%M:%S"), top_n=w["top_n"])
        expected += [(w["window_id"],) + tuple(r) for r in a.report("retry").collect()]
    from tests.compare import rows_of

    assert spark_rows(together) == rows_of(expected)
    assert together.columns == ["window_id", *REPORT_COLUMNS]


def test_site_reports_equal_one_analysis_per_site(spark):
    raw = read_raw_log(spark, table_path(SMALL, "inspection_log"))
    lines = read_table(spark, table_path(SMALL, "line_info"))
    together = jobs.site_retest_reports(raw, lines)
    expected = []
    for site in sorted({r["site"] for r in lines.collect()}):
        site_lines = [r["line"] for r in lines.where(F.col("site") == site).collect()]
        a = Analysis(raw.where(F.col("line").isin(site_lines)))
        expected += [(site,) + tuple(r) for r in a.report("retest").collect()]
    from tests.compare import rows_of

    assert spark_rows(together) == rows_of(expected)


def test_ingest_rerun_replaces_partitions(spark, work):
    source = table_path(SMALL, "inspection_log")
    ingest.ingest_log(spark, source, f"{work}/log", f"{work}/quarantine")
    first = ingest.read_log_table(spark, f"{work}/log").count()
    rejected_first = spark.read.parquet(f"{work}/quarantine").count()
    ingest.ingest_log(spark, source, f"{work}/log", f"{work}/quarantine")
    assert ingest.read_log_table(spark, f"{work}/log").count() == first
    assert spark.read.parquet(f"{work}/quarantine").count() == rejected_first
    raw = read_raw_log(spark, source)
    assert first + rejected_first == raw.count()
    assert first == accepted(typed_projection(raw)).count()
    assert glob.glob(f"{work}/log/dt=*")


def test_late_merge_twice_adds_nothing(spark, work):
    ingest.stage_raw_log(spark, table_path(SMALL, "inspection_log"), f"{work}/log")
    late_rows = read_late_attempts(spark, table_path(SMALL, "late_attempts"))
    late.merge_late_into_table(spark, f"{work}/log", late_rows)
    once = spark_rows(ingest.read_raw_table(spark, f"{work}/log"))
    late.merge_late_into_table(spark, f"{work}/log", late_rows)
    twice = spark_rows(ingest.read_raw_table(spark, f"{work}/log"))
    assert once == twice
    lazy = late.late_arrival_merge(read_raw_log(spark, table_path(SMALL, "inspection_log")), late_rows)
    assert spark_rows(lazy) == once


def test_report_job_writes_two_named_folders_and_rerun_replaces(spark, work):
    source = table_path(SMALL, "inspection_log")
    out = f"{work}/output"
    rows = jobs.report_job(spark, source, out, site="north").collect()
    names = sorted(os.path.basename(p) for p in glob.glob(f"{out}/*"))
    assert names == ["retest_north_2025-07-07_2025-08-09.csv", "retry_north_2025-07-07_2025-08-09.csv"]
    jobs.report_job(spark, source, out, site="north").collect()
    retry = spark.read.option("header", True).csv(f"{out}/retry_north_2025-07-07_2025-08-09.csv")
    assert retry.columns == list(REPORT_COLUMNS)
    assert retry.count() == sum(1 for r in rows if r["grain"] == "retry")


def test_single_file_export_is_one_sorted_file(spark, work):
    raw = read_raw_log(spark, table_path(SMALL, "inspection_log"))
    rep = Analysis(raw).report("retry")
    order = [F.desc_nulls_last("model"), F.desc_nulls_last("test_name"), F.desc_nulls_last("reproduction_rate")]
    path = export_single_csv(rep, f"{work}/export", order)
    parts = glob.glob(f"{work}/export/part-*.csv")
    assert len(parts) == 1 and path.replace("file:", "") == parts[0]
    path = parts[0]
    lines = open(path).read().splitlines()
    assert lines[0].split(",") == list(REPORT_COLUMNS)
    assert len(lines) - 1 == rep.count()
    keys = [(r["model"], r["test_name"], r["reproduction_rate"]) for r in spark.read.option("header", True).option("inferSchema", True).csv(path).collect()]
    assert keys == sorted(keys, key=lambda k: (k[0] or "", k[1] or "", k[2] if k[2] is not None else -1), reverse=True)


def test_pruned_load_reads_only_the_range(spark, work):
    from retestlens.sources.readers import pruned_load

    ingest.stage_raw_log(spark, table_path(SMALL, "inspection_log"), f"{work}/raw")
    df = pruned_load(spark, f"{work}/raw", 20250705, 20250706, ["TOP42"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dt" in plan
    assert set(r["dt"] for r in df.select("dt").distinct().collect()) <= {20250705, 20250706}
    assert set(r["station"] for r in df.select("station").distinct().collect()) <= {"TOP42"}


def test_event_columns_of_ingested_table(spark, work):
    ingest.ingest_log(spark, table_path(SMALL, "inspection_log"), f"{work}/log", f"{work}/q")
    assert ingest.read_log_table(spark, f"{work}/log").columns == list(EVENT_COLUMNS)


def test_window_reports_are_written_one_folder_per_window(spark, work):
    raw = read_raw_log(spark, table_path(SMALL, "inspection_log"))
    lines = read_table(spark, table_path(SMALL, "line_info"))
    windows = read_table(spark, table_path(SMALL, "report_windows"))
    report = jobs.window_reports(raw, lines, windows)
    jobs.write_window_reports(report, windows, f"{work}/windows")
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{work}/windows/report=*"))
    with_rows = {r["window_id"] for r in report.select("window_id").distinct().collect()}
    assert len(folders) == len(with_rows)
    assert all(f.startswith("report=retry_") for f in folders)
    assert "report=retry_north_2025-07-07_2025-08-09_1" in folders or 1 not in with_rows


def test_report_job_cuts_lineage_before_the_reports(spark):
    from retestlens.sources.lineage import checkpoint_dir, cut_lineage

    assert checkpoint_dir(spark) is not None
    raw = read_raw_log(spark, table_path(SMALL, "inspection_log"))
    a = Analysis(raw)
    cut = cut_lineage(a.partials)
    plan = cut._jdf.queryExecution().analyzed().toString()
    assert "Relation" not in plan or "parquet" not in plan.lower()
    assert spark_rows(cut) == spark_rows(a.partials)


def test_corrected_file_clears_old_rejected_rows(spark, work):
    # A made-up row with a bad time, then the same row corrected.
    row = (20250801, "bad", "U1", "M1", "L1", "10.0.0.1", "J1", "T", "PASS", None, "TOP42", None, "1.0")
    for name, at in (("first", "bad"), ("corrected", "20250801120000")):
        rows_source(spark, [(row[0], at, *row[2:])]).write.parquet(f"{work}/{name}")
        ingest.ingest_log(spark, f"{work}/{name}", f"{work}/log", f"{work}/quarantine")
        rejected = ingest.read_quarantine(spark, f"{work}/quarantine").count()
        assert rejected == (1 if name == "first" else 0)
    assert ingest.read_log_table(spark, f"{work}/log").count() == 1


def test_report_job_limits_dates_and_stations(spark, work):
    source = table_path(SMALL, "inspection_log")
    read_raw_log(spark, source).write.partitionBy("dt").parquet(f"{work}/log")
    whole = jobs.report_job(spark, source, f"{work}/a")
    wide = jobs.report_job(spark, f"{work}/log", f"{work}/b", load_dates=(20250101, 20251231))
    assert spark_rows(wide) == spark_rows(whole)
    without_volume = jobs.report_job(spark, f"{work}/log", f"{work}/c", stations=["TOP41"])
    assert without_volume.count() == 0 and without_volume.columns == whole.columns


def test_revisions_of_made_up_reports(spark):
    columns = "grain string, model string, station string, test_name string, first_fail_item string, true_alarm_episodes long, false_alarm_episodes long, reproduction_rate double"
    same = ("retry", None, "TOP42", None, "same", 1, 1, 0.5)
    before = [same, same, ("retry", "M", "TOP42", "T", "gone", 2, 0, 1.0), ("retry", "M", "TOP42", "T", "more", 1, 0, 1.0)]
    after = [same, ("retry", "M", "TOP42", "T", "more", 1, 1, 0.5), ("retest", "M", "TOP42", "T", "new", 0, 3, 0.0)]
    got = jobs.report_revisions(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns)).collect()
    assert sorted(tuple(r)[4:] for r in got) == [
        ("gone", "removed", 2, 0, 0, 0, 1.0, None),
        ("more", "changed", 1, 1, 0, 1, 1.0, 0.5),
        ("new", "added", 0, 0, 0, 3, None, 0.0),
    ]


def test_single_file_reads_back_unchanged(spark, work):
    odd = [('a,"b"', 1), ("two\nlines", 2), (" spaced ", 3)]  # made up to need quoting
    export_single_csv(spark.createDataFrame(odd, "item string, n int"), f"{work}/odd", [F.col("n")])
    export_single_csv(spark.createDataFrame([], "item string, n int"), f"{work}/empty", [F.col("n")])
    (odd_file,) = glob.glob(f"{work}/odd/part-*.csv")
    (empty_file,) = glob.glob(f"{work}/empty/part-*.csv")
    with open(odd_file, newline="") as f:
        assert list(csv.reader(f)) == [["item", "n"], *[[item, str(n)] for item, n in odd]]
    with open(empty_file) as f:
        assert f.read() == "item,n\n"
