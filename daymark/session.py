"""Session settings the jobs rely on, and where jobs may write scratch data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Time values are computed zone-independently, but UTC keeps
# displayed timestamps equal to the stored instants; micros timestamps let Parquet row-group
# statistics skip data on time filters; partition values such as run ids stay strings.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Streaming state (one entry per payment or event id) lives in RocksDB on local disk
    # with checkpointed changes, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings in SESSION_SETTINGS to a running session and return it.

    Settings that size partitions and tasks stay as the cluster has them.
    """
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "daymark") -> SparkSession:
    """Create a session for local use (tests, notebooks, single-node runs)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        # Recording the Python line of every column call takes about as long as building the plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; raises when none is configured.

    Jobs that must write intermediate or scratch tables put them here, never in a
    machine-local temporary folder, so that lost executors and restarted drivers find them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/daymark/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Dataset.checkpoint() at the configured checkpoint root if it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/daymark/rdd")
