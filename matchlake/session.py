"""Spark session settings and the shared folders a job writes to.

Jobs never pick a machine-local folder on their own: durable output goes under
``spark.checkpoint.dir`` (or ``matchlake.warehouse`` when set), which on a
cluster names shared storage. Only when neither is set, as in a local run, does
``ensure_checkpoint_dir`` create a fresh folder for the run.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "matchlake.warehouse"
AS_OF_CONF = "matchlake.asOf"
AS_OF_VARIABLE = "MATCHLAKE_AS_OF"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "matchlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Returns a session with the settings every job here relies on.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    and Arrow for the few pandas-backed steps. On a cluster, pass no master and
    let spark-submit decide; shuffle partitions should then be sized so that a
    partition holds about 128 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pins the session settings that results depend on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Returns the checkpoint folder, setting a fresh one only in local mode.

    On a cluster the folder must be named by ``spark.checkpoint.dir``; a missing
    setting there is an error rather than a silent local fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="matchlake-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no target is given."""
    try:
        configured = spark.conf.get(WAREHOUSE_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/matchlake-warehouse"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job inside the warehouse."""
    return f"{warehouse_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def as_of_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The processing date: the argument, the session setting, the environment's, or today in UTC."""
    as_of = as_of or spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
    if not as_of:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of
