"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from yieldloom.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="yieldloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/yieldloom/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a summary DataFrame and truncate its lineage with a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Materialize a large intermediate result as Parquet so that later scans benefit from column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, label), partition_by)
