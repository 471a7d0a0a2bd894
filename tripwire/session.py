"""Session settings and the shared work folder.

Jobs that materialise intermediate tables (stream sinks, checkpoints, history
tables) write below the folder named by ``spark.checkpoint.dir``: on a cluster
that is a shared, fault-tolerant file system, so a lost executor or a
restarted driver finds the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tripwire", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library expects.

    ``conf`` entries override the defaults.  On a cluster, pass
    ``spark.checkpoint.dir`` pointing at shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set: a machine-local default would break as soon
    as a task runs on another host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` below the checkpoint root.

    Passing the same ``run_id`` again resumes that run (its checkpoints and
    tables); a fresh id gives a fresh folder.
    """
    return f"{checkpoint_root(spark)}/tripwire/{job}/{run_id or uuid.uuid4().hex}"
