"""Spark session settings and the shared working folder.

Jobs that write tables, change logs or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared by all executors (HDFS, S3, a network mount). Only a local-mode session
without the setting gets a fresh private temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC instants, ANSI arithmetic, adaptive
# execution (partition coalescing and skew-join splitting) and the RocksDB
# state store, which keeps streaming state off the JVM heap.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "eventide",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings the jobs expect.

    The number of shuffle partitions stays as the cluster has it unless given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, as a qualified path.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new private temporary folder is made and registered; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = sc.getConf().get(CHECKPOINT_DIR_KEY) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
            root = tempfile.mkdtemp(prefix="eventide-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the shared folder; writers create it."""
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
