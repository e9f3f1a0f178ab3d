"""Session settings and shared storage locations.

Jobs that persist intermediate tables or streaming state write below the shared folder named
by ``spark.checkpoint.dir``. On a cluster that folder must be on shared storage; the library
never substitutes a machine-local folder there. Only a local-mode session without the setting
(a developer's laptop or a unit test) gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from runtime sizes,
# splits skewed shuffle partitions (a single repository or grant can hold a large share of
# rows) and coalesces small ones.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # shuffle partitions of about 256 MB after coalescing, and scan splits of the same size,
    # keep task counts moderate on very large inputs while fitting executor memory
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

INITIAL_PARTITIONS = 8192

_local_roots: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "repotrace",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Without ``shuffle_partitions``, every batch shuffle starts with ``INITIAL_PARTITIONS``.
    Adaptive execution joins small ones, but cannot split those of an aggregation, so the number
    must suit the largest tables.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    else:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                                 str(INITIAL_PARTITIONS))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session without it gets a
    fresh temporary folder for the life of the process; any other session must set it.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs "
                           "that persist tables or streaming state")
    if app_id not in _local_roots:
        _local_roots[app_id] = tempfile.mkdtemp(prefix="repotrace-")
        spark.sparkContext.setCheckpointDir(_local_roots[app_id] + "/rdd")
    return _local_roots[app_id]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job; nothing else writes there."""
    return f"{shared_root(spark)}/repotrace/{job}/run-{uuid.uuid4().hex}"


def input_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a job's output on one input, so a rerun replaces its own output."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/repotrace/{job}/input-{digest}"
