"""Session helpers: a configured local session for scripts and tests, and the
shared working folder that jobs write their tables and markers into.

Jobs never pick a machine-local folder on a cluster. Everything they persist
goes under the folder the cluster names in ``spark.checkpoint.dir``; only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session of this library should carry. Binary string order
#: and UTC timestamps are part of the results, not tuning.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "keyranges") -> SparkSession:
    """A local session with the library's settings (for scripts and tests)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where unset.

    On a cluster the folder must be shared storage named by the cluster in
    ``spark.checkpoint.dir``; a missing setting there is an error. A local-mode
    session without it gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs")
    path = tempfile.mkdtemp(prefix="keyranges-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/keyranges/{name}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for a job whose state must survive restarts.

    The conf ``keyranges.output.dir`` chooses the parent; by default it is the
    shared checkpoint folder.
    """
    base = spark.conf.get("keyranges.output.dir", None) or \
        ensure_checkpoint_dir(spark).rstrip("/") + "/keyranges"
    return os.path.join(base.rstrip("/"), name) if "://" not in base \
        else base.rstrip("/") + "/" + name


def checkpoint(df):
    """Reliably checkpoint a DataFrame, computing it only once.

    Writing a checkpoint recomputes an unpersisted plan, so the plan is
    persisted for the duration of the write and released afterwards.
    """
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
