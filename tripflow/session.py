"""Session helpers: the shared work folder and small, checked broadcasts.

Jobs that write tables or cut lineage put their output under the folder that
the cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session without one (a laptop or a test run) gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Dimension tables (stations, weather hours, zones, file listings) are
#: broadcast only when their row count is at most this many rows.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  A local session without either gets its own temporary folder;
    a cluster session without one is an error, because a machine-local folder
    is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tripflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work folder for one job run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back, which cuts the lineage too."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SmallTable:
    """A dimension computed once and cached, with its row count.

    Joins broadcast it only when ``rows <= max_rows``; above the bound they
    use it as an ordinary (shuffled) join side.
    """

    df: DataFrame
    rows: int
    max_rows: int = DEFAULT_BROADCAST_ROWS

    @property
    def small(self) -> bool:
        return self.rows <= self.max_rows

    def side(self, df: DataFrame | None = None) -> DataFrame:
        """``df`` (default: the table itself, or a projection of it) as a join side."""
        target = self.df if df is None else df
        return F.broadcast(target) if self.small else target


def small_table(df: "DataFrame | SmallTable", max_rows: int = DEFAULT_BROADCAST_ROWS) -> SmallTable:
    """Cache ``df`` and count it in one pass (idempotent for a SmallTable).

    Dimensions have a short lineage (a scan and a few projections), so a
    cached block lost with an executor is simply recomputed.
    """
    if isinstance(df, SmallTable):
        return df
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    return SmallTable(stored, stored.count(), max_rows)


def bounded_broadcast(df: "DataFrame | SmallTable", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` as a join side: broadcast if it holds at most ``max_rows`` rows.

    The dimension is cached while it is counted, so the count and the
    broadcast read the same stored rows instead of computing it twice.  Above the bound it is returned unmarked, so Spark
    falls back to a shuffle join, which adaptive execution can still turn
    into a broadcast at run time.
    """
    if isinstance(df, DataFrame) and df.isStreaming:
        return df
    return small_table(df, max_rows).side()


def local_session(app_name: str = "tripflow", cores: int | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (for scripts and tests)."""
    master = f"local[{cores}]" if cores else "local[*]"
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", os.environ.get("TRIPFLOW_SHUFFLE_PARTITIONS", "8"))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("TRIPFLOW_DRIVER_MEMORY", "8g"))
    )
    return builder.getOrCreate()
