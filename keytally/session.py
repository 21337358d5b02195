"""Session helpers: the shared work folder and table paths."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write tables, checkpoints and reports under.

    This is the session's ``spark.checkpoint.dir``, which a cluster points at
    storage every executor can reach.  Only a local-mode session without one
    gets a fresh temporary folder (and the setting is filled in with it).
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keytally-"))
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return os.path.join(work_root(spark), "keytally", job, uuid.uuid4().hex)


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a batch scan over the session's cores when it has fewer splits.

    JSON decoding is CPU-bound and runs where the rows are read.  A table
    stored as a few unsplittable files (one Parquet row group each) would
    otherwise be decoded by a handful of tasks; a round-robin repartition
    puts every core to work.  Large tables read as many splits and are left
    alone, so no shuffle is added where the scan is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    For plans that read one expensive input (such as freshly decoded
    records) from several branches: each branch then scans the stored table,
    with column pruning, instead of recomputing the input; the written table
    also cuts the lineage, so a lost executor does not replay the parse.
    """
    spark = df.sparkSession
    path = os.path.join(new_work_dir(spark, job), "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """``spark.read.parquet(path)``, or None when nothing exists at ``path``.

    Only a missing path counts as absent; any other read error is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND" or "Path does not exist" in str(err):
            return None
        raise
