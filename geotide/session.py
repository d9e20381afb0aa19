"""Session helpers: a configured SparkSession and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC for all date/time fields, AQE for runtime re-planning
#: (partition coalescing and skew-join splitting), and stream state on disk rather than in memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "geotide", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a local session with the library defaults and the UI turned off.

    In local mode the driver JVM runs every task, so its heap is the memory of the whole job."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_utc(spark)
    shared_dir(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All event times are UTC; pin the session time zone so date/hour functions agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names a distributed file system folder.  Only when it is unset
    (a local run) a fresh local folder is created and registered, so checkpoints and written
    tables still have a home.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        root = configured
    elif not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    else:
        root = tempfile.mkdtemp(prefix="geotide-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder for the tables a job writes for one input folder.

    The same job over the same input always maps to the same folder, so a rerun replaces its
    earlier outputs instead of adding to them.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/geotide-tables/{job}/{tag}"
