"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects. UTC is required: dates are UTC calendar days.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Deletes a query's shuffle files when that query ends.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "marketsignals") -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Dates are UTC calendar days; pin the session zone if a caller left it unset."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="marketsignals-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from the shared checkpoint folder from then on.

    Later failures need not repeat the work before it, whichever executors are
    lost. The shuffle files behind it are deleted at once: large inputs would
    otherwise keep those of every step on disk.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(TIDY, "false")
    spark.conf.set(TIDY, "true")
    try:
        return df.select("*").checkpoint()  # a query reads the setting when it is made
    finally:
        spark.conf.set(TIDY, before)


def work_root(spark: SparkSession) -> str:
    """Root under which jobs without an explicit output folder write their tables.

    ``spark.marketsignals.tables`` names it, else ``spark.checkpoint.dir``. Both are the
    same in every session, so that a restarted job finds what it has written. Only a local
    session without either uses its own checkpoint folder.
    """
    root = (spark.conf.get("spark.marketsignals.tables", None) or spark.conf.get("spark.checkpoint.dir", None)
            or checkpoint_dir(spark))
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "marketsignals-tables")
