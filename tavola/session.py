"""Session helpers: building a session for local runs and finding the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: ANSI semantics, wall-clock timestamps without zones, adaptive
# execution (partition coalescing and skew-join splitting) on.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tavola", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; on a cluster pass no master."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder that write jobs and streaming checkpoints use.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (it must be on storage every
    executor sees). Only when the session names none, as in a local test, a fresh local folder is
    created and set as the session's checkpoint folder. Executors on other machines could not see
    such a folder, so a session on a cluster must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="tavola-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder of its own for one run of ``job`` under the shared root; never reused."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared folder from then on.

    Loops use it to cut the plan of earlier passes. The rows survive lost executors.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
