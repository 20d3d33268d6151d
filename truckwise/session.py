"""Session and work-folder helpers.

Jobs that write intermediate tables (prepared features, models, trial logs)
place them under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  A folder is only set here when the
session has none, which is the case in local tests.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from truckwise.sources import store

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "truckwise", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings these jobs assume: UTC, AQE on, UI off.

    ``checkpoint_dir`` is only for sessions without a cluster-wide setting,
    such as local tests; a cluster names its shared folder itself.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, or a local one made only when none is set."""
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    current = tempfile.mkdtemp(prefix="truckwise-ckpt-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A stable folder under the checkpoint folder for outputs derived from ``tables_dir``.

    The folder name is a hash of the input folder so that jobs over different
    inputs never share artifacts, while reruns over the same input find them.
    """
    base = ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(store.qualified(spark, tables_dir).encode()).hexdigest()[:12]
    return "/".join([base.rstrip("/"), "truckwise", tag, *parts])


def ship_by_value(module) -> None:
    """Pickle a module's functions by value, so Python workers need not have the package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
