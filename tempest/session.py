"""Session settings and the shared work folder used by sinks and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every tempest job expects: UTC times, adaptive execution with
#: skew handling, Arrow for the few pandas steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tempest",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with tempest's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Pin the settings that results depend on (time zone) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state processors need the RocksDB state store; set it for queries
    started from now on (a checkpoint keeps the provider it was made with)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, as tests do; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root and not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="tempest-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one run of one job."""
    return f"{work_root(spark)}/tempest/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back. What builds on it
    reads the table instead of computing it again, also after a lost executor."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
