"""Writers for reports and log tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


#: Quotes inside text are doubled and spaces at its ends kept, so that it reads back unchanged.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: Load dates a task writes side by side; a log of more dates is sorted from there on.
OPEN_FILES = 100
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_csv(df: DataFrame, uri: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing that folder if it exists."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(uri)


def report_folder(root: str, grain: str, site: str, start: str, end: str) -> str:
    """``{root}/{grain}_{site}_{start date}_{end date}.csv``: the folder one report is written to."""
    return f"{root.rstrip('/')}/{grain}_{site}_{start.split(' ')[0]}_{end.split(' ')[0]}.csv"


def write_report_pair(retry: DataFrame, retest: DataFrame, root: str, site: str, start: str, end: str) -> tuple[str, str]:
    """Write both reports under ``root``; a rerun replaces the folders of the same parameters."""
    paths = tuple(report_folder(root, g, site, start, end) for g in ("retry", "retest"))
    write_csv(retry, paths[0])
    write_csv(retest, paths[1])
    return paths


def export_single_csv(report: DataFrame, uri: str, order: Sequence[Column]) -> str:
    """Write a small report as exactly one sorted CSV file with a header, even if empty; returns the file path.

    A report has one row per defect item, not per attempt, so one task can hold it.
    """
    write_csv(report.orderBy(*order).coalesce(1), uri)
    files = [f for f in list_files(report.sparkSession, uri) if f.rsplit("/", 1)[-1].startswith("part-")]
    return files[0] if len(files) == 1 else uri


def list_files(spark, uri: str) -> list[str]:
    """Paths of the files directly under ``uri``, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().toString() for st in fs.listStatus(path) if st.isFile()]


def folder_exists(spark, uri: str) -> bool:
    """Whether there is anything at ``uri``, on any Hadoop file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def write_partitioned(df: DataFrame, uri: str, mode: str = "overwrite", by: Sequence[str] = ("dt",), open_files: int = OPEN_FILES) -> None:
    """Write a log table partitioned by load date, or by the columns ``by``.

    In overwrite mode only the load dates present in ``df`` are replaced
    (dynamic partition overwrite), so reloading the same files never doubles rows
    and other dates stay untouched. A task keeps the files of up to
    ``open_files`` partitions open, so it need not sort its rows, and spill them,
    first; 0 sorts them, which suits rows already dealt out by ``by``.
    """
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, open_files)
    try:
        (
            df.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(uri)
        )
    finally:
        conf.set(_OPEN_FILES_SETTING, before)


def fresh_folder(parent: str, prefix: str) -> str:
    """A new, unused folder name under ``parent`` (nothing is created or removed)."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
