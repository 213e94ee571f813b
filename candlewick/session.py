"""Session helpers: a configured local session and the shared work folder.

Jobs that write (the bar store, exports, stream checkpoints) put their files
under the cluster's ``spark.checkpoint.dir``, which must be a shared folder
on a cluster.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, ANSI, AQE)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("candlewick")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for files the jobs write.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  A local session without one gets a new temporary folder, set as
    its context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write there")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candlewick-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path under the work root for one run of one job; writers create it."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a pattern, too) exists in whatever store it names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(found))


#: Spark's setting for removing shuffle files at the end of a query.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Tables written by ``stored`` within each open ``scratch_tables`` block, the innermost last.
_scratch: list[list[str]] = []


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes within this block when it ends.

    Whatever is needed later must have been written otherwise by then.
    """
    _scratch.append([])
    try:
        yield
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, _scratch.pop()):
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


@contextmanager
def spent_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query in this block when the query ends.

    For queries that write their result: nothing reads those files again, and
    otherwise they stay on the executors' disks until the driver collects garbage.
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


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the work root and read it back.

    Later steps then start from files that every executor can read, so the
    steps before run once and a lost executor doesn't bring them back.
    """
    path = new_run_dir(df.sparkSession, name)
    if _scratch:
        _scratch[-1].append(path)
    with spent_shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
