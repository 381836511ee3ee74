"""Session settings the jobs rely on, and shared scratch locations."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Options every job needs regardless of who built the session: strict casts fail
# loudly (ANSI), wall-clock timestamps are never shifted (UTC session zone) and
# AQE re-plans joins, coalesces small shuffles and splits skewed partitions.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the library depends on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


#: Most bytes of a stored table that one task scans, and least partitions of a shuffle before Spark merges small ones.
SCAN_BYTES, SHUFFLE_PARTITIONS = 16 << 20, 512


def configure_text_tables(spark: SparkSession) -> SparkSession:
    """``configure``, with tasks small enough to sort rows of repetitive text in memory.

    Such rows take dozens of times their stored size once read, so scans and shuffles are cut finer than by default.
    """
    configure(spark)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if size(spark.conf.get("spark.sql.files.maxPartitionBytes")) > SCAN_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))
    # Rows shuffled by cell and date can then be joined by cell, date and hour as they lie.
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if int(spark.conf.get(initial, None) or 0) < SHUFFLE_PARTITIONS:
        spark.conf.set(initial, str(SHUFFLE_PARTITIONS))
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "roadwx") -> SparkSession:
    """A local session for development and tests; clusters pass their own."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return configure(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Every executor must reach it, so only a session on a single machine may go
    without the setting: it then gets a private temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="roadwx-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder (and its parents) on whatever file system its path names."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint location for one job's files."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return make_folder(spark, f"{base}/roadwx-work/{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to shared scratch storage and return it reread.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = scratch_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per session).

    ``addPyFile`` sends a zip of the package from the driver to every executor.
    """
    import roadwx

    sc = spark.sparkContext
    if getattr(sc, "_roadwx_shipped", False):
        return
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(roadwx.__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadwx-code-"), "roadwx")
    sc.addPyFile(shutil.make_archive(archive, "zip", package_root, "roadwx"))
    sc._roadwx_shipped = True
