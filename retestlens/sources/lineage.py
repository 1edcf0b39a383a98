"""Cutting long lineages on the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if it was not.

    It is ``spark.checkpoint.dir`` of the session, else the context's. Only a
    local-mode session without either gets a new temporary folder, which its
    single machine can always reach; on a cluster a missing setting is an error,
    since every executor has to reach the folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="retestlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so a lost executor only recomputes from there.

    Uses a reliable checkpoint, never a local one.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder, for a job's outputs."""
    from retestlens.sources.sinks import fresh_folder

    return fresh_folder(checkpoint_dir(spark), name)
