"""Session settings the library relies on, and the shared scratch folder."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: instants are rendered and bucketed in UTC, AQE
# re-plans joins and coalesces small shuffles at run time, and skewed join
# partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "logscope",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session.

    Only SQL settings that can change at run time are touched; the session
    time zone must be UTC because bucket edges, dates and rendered times are
    defined in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is read from the session (``spark.checkpoint.dir`` / ``setCheckpointDir``).
    Only a local-mode session without one gets a fresh private folder, so that
    tests and single-machine runs work; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logscope-ckpt-"))
    return sc.getCheckpointDir()


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) objects of Hadoop for ``path``, whatever store it names."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder.

    What is written there is removed when the Python process ends.
    """
    base = checkpoint_dir(spark)
    path = os.path.join(base, "logscope", f"{label}-{uuid.uuid4().hex}")
    atexit.register(_remove, *hadoop_path(spark, path))
    return path


def _remove(system, path) -> None:
    """Delete a scratch folder; a Java process that has ended already leaves it behind."""
    try:
        system.delete(path, True)
    except (Py4JError, OSError):
        pass


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Used where one intermediate feeds several branches of a job (so the input
    scan and shuffle run once), and to cut long lineage. Parquet keeps the
    staged table columnar, so each branch reads only the columns it needs.
    Unlike a local checkpoint the result survives the loss of an executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stage_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """``stage`` several tables, keyed by their labels, at the same time."""
    with ThreadPoolExecutor(len(tables) or 1) as pool:
        written = {label: pool.submit(inheritable_thread_target(df.sparkSession)(stage), df, label)
                   for label, df in tables.items()}
        return {label: found.result() for label, found in written.items()}
