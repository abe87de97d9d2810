"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast a lookup table only when its estimated size stays below this many bytes.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local session without
    the setting gets a fresh private folder, which is then also registered as the
    checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="vectorloom-"))
    return context.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, job: str = "materialized") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and continue from the stored copy.

    This cuts the lineage like a reliable checkpoint, computes ``df`` once, and
    survives the loss of any executor: the copy lives in shared storage, not in
    executor memory or local disks.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fits_broadcast(rows: int, row_bytes: int, limit: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``rows`` rows of about ``row_bytes`` bytes stay under ``limit``."""
    return rows * row_bytes <= limit


def maybe_broadcast(df: DataFrame, max_rows: int | None, row_bytes: int,
                    limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when a proven row bound keeps ``df`` under ``limit`` bytes.

    ``max_rows`` is an upper bound on the rows of ``df`` (for example the row count of
    the raw table it was derived from); ``None`` means unknown, so no hint is given
    and the planner keeps its shuffle join (adaptive execution may still switch to a
    broadcast at run time from measured sizes).
    """
    if max_rows is not None and fits_broadcast(max_rows, row_bytes, limit):
        return F.broadcast(df)
    return df
