"""Session construction and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "campusflow.work.dir"
# Largest table, before its filters, from whose keys Spark may build a Bloom filter for the other side of a join.
# The filter itself never passes 8 MB. Spark's own limit of 10 MB would rule out every large history.
BLOOM_FILTER_SOURCE = "10TB"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "campusflow", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, ANSI, no web UI.

    ``master`` None leaves the master to ``spark-submit`` or the cluster.
    ``shuffle_partitions`` is the initial shuffle width. Left unset, the
    cluster's own setting applies; on a large cluster it should be high
    (thousands): adaptive execution coalesces small partitions after each
    shuffle, but it splits oversized partitions only on the sides of skewed joins.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold", BLOOM_FILTER_SOURCE)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must already point at shared storage. Only a
    local-mode session without one gets a fresh private folder, so that tests
    and single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="campusflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's outputs.

    ``campusflow.work.dir`` wins when set; otherwise the folder lives under the
    checkpoint root. Each call returns a path nobody has written yet, so a run
    never overwrites or deletes another run's files.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}/{uuid.uuid4().hex}"


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the caller's settings that keeps columns apart whose names differ by case only.

    The caller's own session, which other queries may be using, is left as it is.
    """
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            other.conf.set(key, value)
    other.conf.set("spark.sql.caseSensitive", "true")
    return other


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each query run in this block as soon as it ends.

    Otherwise they stay until the driver's garbage collector finds their plans, which on a
    driver with memory to spare may be never, and the executors' disks fill up.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    The rows survive the loss of any executor, and plans built on them do not
    repeat the work behind them, so its shuffle files go once it is written.
    """
    path = work_dir(df.sparkSession, purpose)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
