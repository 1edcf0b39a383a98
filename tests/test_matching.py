"""Late rows find their copies without shuffling the log, and merges take all files that have arrived."""

import os
import tempfile

from pyspark.sql import functions as F

from retestlens.sources import ingest
from retestlens.sources.late import late_arrival_merge, new_late_rows
from retestlens.sources.matching import deal_out, possible_matches
from retestlens.sources.readers import rows_source
from retestlens.sources.schema import RAW_COLUMNS
from retestlens.streaming import log_stream
from retestlens.streaming.log_stream import read_ingested, stream_late_upsert, upsert_batch
from tests.compare import spark_rows


def attempt(unit, item=None, dt=20250801):
    """A made-up raw log row."""
    return (dt, "20250801120000", unit, "M1", "L1", "10.0.0.1", "J1", "T", "FAIL", item, "TOP42", None, "1.0")


def test_the_log_is_filtered_where_it_is_read(spark):
    log = rows_source(spark, [attempt("A"), attempt("A"), attempt("B", ""), attempt("C")])
    late = rows_source(spark, [attempt("A"), attempt("B"), attempt("D"), attempt("D")])
    new = new_late_rows(log, late)
    assert sorted(r["unit_id"] for r in new.collect()) == ["B", "D"]
    kept = possible_matches(log, late, RAW_COLUMNS)
    assert [r["unit_id"] for r in kept.collect()] == ["A", "A"]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert possible_matches(log, late, RAW_COLUMNS, max_keys=1).count() == 4
    assert spark_rows(late_arrival_merge(log, late, keep=True)) == spark_rows(log.unionByName(new))


def test_all_arrived_files_are_merged_together(spark):
    work = tempfile.mkdtemp(prefix="retestlens-test-")
    rows_source(spark, [attempt("A")]).write.partitionBy("dt").parquet(f"{work}/log")
    for unit in "ABB":
        rows_source(spark, [attempt(unit)]).select("*", F.timestamp_seconds(F.lit(1_754_000_000)).alias("received_at")).coalesce(1).write.mode("append").parquet(f"{work}/landing")
    stream_late_upsert(spark, f"{work}/landing", f"{work}/log", f"{work}/ckpt").awaitTermination()
    assert sorted(r["unit_id"] for r in ingest.read_raw_table(spark, f"{work}/log").collect()) == ["A", "B"]
    assert [n for n in os.listdir(f"{work}/ckpt/commits") if not n.startswith(".")] == ["0"]


def test_load_dates_are_written_side_by_side(spark):
    work = tempfile.mkdtemp(prefix="retestlens-test-")
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    days = [attempt(f"U{n}", dt=20250701 + n % 3) for n in range(9)]
    rows_source(spark, days).coalesce(1).write.parquet(f"{work}/raw")
    ingest.stage_raw_log(spark, f"{work}/raw", f"{work}/log")
    assert spark_rows(ingest.read_raw_table(spark, f"{work}/log")) == spark_rows(rows_source(spark, days))
    assert spark.conf.get(setting) == before


def test_a_larger_log_gets_more_tasks(spark):
    rows = spark.range(100).select(F.col("id").cast("string").alias("unit_id"))
    assert deal_out(rows, 100, "unit_id", task_rows=5).rdd.getNumPartitions() == 20
    assert deal_out(rows, 100, "unit_id").rdd.getNumPartitions() <= 4


def test_ingested_rows_are_told_apart_by_their_raw_text(spark):
    work = tempfile.mkdtemp(prefix="retestlens-test-")
    first = attempt("A")
    others = [(*first[:8], "fail", *first[9:]), (*first[:12], "1.00")]
    for number, batch in enumerate([[first, first], [first, *others], others]):
        upsert_batch(spark, rows_source(spark, batch), f"{work}/log", f"{work}/quarantine", number)
    assert [(r["result"], r["duration"]) for r in read_ingested(spark, f"{work}/log").collect()] == [("FAIL", 1.0)] * 3
    # Equal rows are found without a digest of each in the table.
    assert "row_key" not in spark.read.parquet(f"{work}/log").columns


def test_ingested_values_are_stored_once(spark):
    work = tempfile.mkdtemp(prefix="retestlens-test-")
    raw = rows_source(spark, [attempt("A"), (*attempt("B")[:8], "pass", "x", "TOP31", "E034", "no number")])
    upsert_batch(spark, raw, f"{work}/log", f"{work}/quarantine", 0)
    assert not {"inspected_at", "result", "duration"} & set(spark.read.parquet(f"{work}/log").columns)
    ingested = read_ingested(spark, f"{work}/log")
    assert ingested.columns == ingest.accepted_rows(raw).columns
    assert spark_rows(ingested) == spark_rows(ingest.accepted_rows(raw))


def test_histories_are_dealt_out_by_their_number(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="retestlens-test-")
    upsert_batch(spark, rows_source(spark, [attempt(f"U{n}") for n in range(9)]), f"{work}/log", f"{work}/quarantine", 0)
    monkeypatch.setattr(log_stream, "deal_out", lambda *args: deal_out(*args, task_rows=1))
    units = spark.createDataFrame([(f"U{n}",) for n in range(9)], "unit_id string")
    histories = log_stream.read_histories(spark, f"{work}/log", units)
    assert sorted(r["unit_id"] for r in histories.collect()) == [f"U{n}" for n in range(9)]
    assert histories.rdd.getNumPartitions() == 9
