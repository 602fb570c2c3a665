"""Session helpers: a sensible local session and the shared work folder.

Jobs that write tables (conversions, quarantines, stream sinks, checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder is shared storage, so every executor and a restarted
driver can see what an earlier attempt wrote.  Only when the setting is absent
(a laptop, a unit test) do we create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "reelstats", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


# Private work folders of applications started without spark.checkpoint.dir, by application id.
_PRIVATE_ROOTS: dict[str, str] = {}


# Target size of one scan split and one post-shuffle partition.
PARTITION_BYTES = 256 * 1024 * 1024
# Shuffle partitions never fall below this, so small inputs still spread over a cluster.
MIN_SHUFFLE_PARTITIONS = 200
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_settings(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session settings sized for reading ``input_bytes`` of Parquet on a cluster.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each, so a
    task's share of a sort, aggregate or join fits in executor memory with room
    to spill; adaptive execution then merges small shuffle partitions and splits
    skewed ones (a hot movie or a heavy user) at run time.  Stream state goes to
    RocksDB on local disk rather than the executor heap.  Pass the result to
    ``SparkSession.builder.config(map=...)``; settings already given to the
    cluster are the caller's to keep.
    """
    partitions = max(MIN_SHUFFLE_PARTITIONS, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.session.timeZone": "UTC",
    }


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints this library writes.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset (a laptop
    or a unit test; Spark does not allow setting it on a running session), a
    private folder is created once per application and registered as the
    checkpoint folder, so that ``DataFrame.checkpoint()`` works too.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    app = spark.sparkContext.applicationId
    if app not in _PRIVATE_ROOTS:
        made = tempfile.mkdtemp(prefix="reelstats-")
        spark.sparkContext.setCheckpointDir(os.path.join(made, "rdd-checkpoints"))
        _PRIVATE_ROOTS[app] = made
    return _PRIVATE_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
