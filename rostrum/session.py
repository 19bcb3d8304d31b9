"""Session helpers: building a local session for tests and tools, and finding the shared
work folder where jobs write their tables and checkpoints.

On a cluster the work folder is the shared ``spark.checkpoint.dir`` the cluster names.  Only
when that setting is absent (a laptop or a test) do we create a private folder and make it the
context's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rostrum") -> SparkSession:
    """A local session tuned like the cluster profile: AQE on, UI off, Arrow on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def _context(spark: SparkSession):
    """The SparkContext, or None for a remote (Spark Connect) session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, snapshots and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When neither is set, a
    local session gets a private temporary folder; a cluster session is refused, since a
    machine-local folder would not be seen by the executors.
    """
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    sc = _context(spark)
    existing = sc.getCheckpointDir() if sc is not None else None
    if existing:
        return existing.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local"):
        raise ValueError(f"set {WORK_DIR_CONF} to a folder on shared storage: the jobs keep tables there")
    if sc is None:
        raise ValueError(f"set {WORK_DIR_CONF}: a remote session can't be given a folder")
    # The setting itself can't change in a running session; the context keeps the folder instead.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rostrum-work-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = work_dir(spark)
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def task_slots(spark: SparkSession) -> int | None:
    """How many tasks the cluster runs at once, when the session can tell."""
    sc = _context(spark)
    return sc.defaultParallelism if sc is not None else None


def partition_count(df) -> int | None:
    """Partitions of ``df``'s physical plan, when the session can tell without running it."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def table_root(spark: SparkSession) -> str:
    """Folder under the work dir that holds the serving tables written by the jobs."""
    return f"{work_dir(spark)}/tables"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the work dir (nothing is created until written)."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that Spark uses for ``path``, and the path as it knows it.

    A path without a scheme belongs to the cluster's default file system, not to the local disk.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return bool(fs.exists(where))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, where = _file_system(spark, path)
    if not fs.exists(where):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(where) if s.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return bool(fs.exists(where) and fs.getFileStatus(where).isDirectory())


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (callers pass only paths they wrote)."""
    fs, where = _file_system(spark, path)
    fs.delete(where, True)
