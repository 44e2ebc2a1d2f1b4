"""Session settings the library relies on, and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Raw click lines sometimes repeat a key; the JSON parser keeps the last one
# instead of rejecting the whole line.
_SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the click decoders need. Idempotent."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = "local[*]", app_name: str = "clickpulse",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests: UTC, AQE on, no UI.

    With ``master=None`` the master and resources come from spark-submit and
    the cluster's defaults; only the library's own settings are applied.
    """
    if master is None:
        return configure(SparkSession.builder.appName(app_name).getOrCreate())
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and lineage cuts live below it, so
    they survive the loss of any executor. The setting must be present.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute an intermediate result once for a plan that reads it several times.

    Used where one plan consumes the same intermediate in ways the optimizer
    cannot share (each consumer prunes it differently). With a shared
    checkpoint folder the result is written there and read back: the copy
    survives the loss of executors and the lineage is cut. Without one it is
    persisted in memory and on local disk, and Spark recomputes lost blocks
    from the lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
            persisted.count()
            return persisted
        sc.setCheckpointDir(f"{configured.rstrip('/')}/rdd-checkpoints")
    return df.checkpoint(eager=True)
