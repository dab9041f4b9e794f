"""Session-level helpers: shared checkpoint folder, size-checked broadcast.

Jobs cut lineage by writing to the folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a
session that lacks it (a local test) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast in a join. Hourly
# statistics hold one row per hour (about 60 bytes), so 500k rows cover 57
# years in about 30 MB, cheap to ship to every executor.
DEFAULT_BROADCAST_ROWS = 500_000


def is_single_process(master: str) -> bool:
    """Whether the driver's own process runs all tasks (``local-cluster`` starts others)."""
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set once if it is missing.

    ``spark.checkpoint.dir`` is read from the session; only a session that
    lacks it (a local test) gets a fresh folder of its own. On a cluster that is
    an error, since executors couldn't read each other's files there. The context's
    RDD checkpoint folder is set only when it has none yet, since each
    setting creates a new subfolder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext._jsc.getCheckpointDir()
    if not conf and context_dir.isPresent():
        conf = context_dir.get()
    if not conf:
        if not is_single_process(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf = tempfile.mkdtemp(prefix="horae-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if not context_dir.isPresent():
        spark.sparkContext.setCheckpointDir(conf)
    return conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage so a lost executor costs a re-read, not a recomputation,
    and lets later stages prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value) -> Iterator[None]:
    """A session setting that holds within this block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def few_listing_tasks(spark: SparkSession):
    """Within this block, tables of many folders or files are listed by one task for each core.

    By default, Spark starts a task for each folder, and what a task reports to the
    driver is many times the size of its short list. A stream lists its input while it runs.
    """
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)


def broadcast_if_small(df: DataFrame, row_bound: int, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a proven bound on its rows is small.

    ``row_bound`` must be an upper bound on the row count (for example the
    number of hours between the first and the last reading); beyond
    ``limit`` the join falls back to a shuffle join that AQE may still
    convert or split for skew.
    """
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(df)
    return df


def spread(scan: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a freshly read table over all cores when its files split too coarsely.

    A single large Parquet row group becomes one task; CPU-heavy per-row work
    (regex cleaning, parsing, resampling) would then run on one core. Only
    then is the scan repartitioned round-robin; a table already split into
    at least ``min_partitions`` (default: the cluster's default parallelism)
    is returned unchanged. Filters and column pruning still reach the scan,
    since Catalyst pushes them through a repartition. Call it on a scan, not
    on a plan with shuffles, because counting partitions plans the input.
    """
    target = min_partitions or scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < target:
        return scan.repartition(target)
    return scan


class ScratchSpace:
    """Intermediate tables of one job, removed together when the job is done.

    Paths are fresh names under the checkpoint folder, created by this
    object; ``release`` deletes exactly those paths and nothing else.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def materialize(self, df: DataFrame, name: str = "table") -> DataFrame:
        path = scratch_path(self.spark, name)
        self.paths.append(path)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def release(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self.paths:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            path.getFileSystem(conf).delete(path, True)
