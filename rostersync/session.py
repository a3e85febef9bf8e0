"""Session settings and the shared work folder.

Jobs that write intermediate tables (change sets, snapshots, stream state)
put them under the shared folder the cluster names in ``spark.checkpoint.dir``,
so they survive the loss of any executor.  Only when that setting is absent,
as in a local test session, does the library pick a local folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_local_root: str | None = None

# Settings the jobs are designed for.  Adaptive execution re-plans joins with
# runtime sizes (broadcasting a side only once its real size is known to be
# small), splits skewed partitions of joins and coalesces small partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
    # Stream state (one record per email) lives in RocksDB on local disk and
    # is checkpointed incrementally, instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str = "local[*]", app_name: str = "rostersync", shuffle_partitions: int | None = None
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    b = SparkSession.builder.master(master).appName(app_name)
    b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a local one only where none is configured."""
    global _local_root
    sc = _context(spark)
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    existing = sc.getCheckpointDir() if sc is not None else None
    if existing:
        return existing.rstrip("/")
    if sc is not None and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share; "
            f"a folder on this machine can't serve {sc.master}"
        )
    if _local_root is None:
        _local_root = tempfile.mkdtemp(prefix="rostersync-")
    if sc is not None:
        sc.setCheckpointDir(_local_root)
    return _local_root


def new_run_id() -> str:
    """A unique id that sorts by start time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rostersync/{job}/{new_run_id()}"
