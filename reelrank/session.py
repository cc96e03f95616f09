"""Where jobs keep the tables they write.

Jobs write intermediate tables under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder Spark uses for
``DataFrame.checkpoint``), so every executor can read them back and a lost
executor never loses a finished stage. Each run gets its own subfolder,
which goes when the Spark application ends. Results that should outlive the
application are written to a folder the caller names.
"""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _send_code(application: str) -> None:
    package = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package):  # else it runs from a file that was sent already
        parent, name = os.path.split(package)
        archive = os.path.join(tempfile.mkdtemp(prefix="reelrank-code-"), name)
        SparkContext._active_spark_context.addPyFile(shutil.make_archive(archive, "zip", parent, name))


def share_code(spark: SparkSession) -> None:
    """Send this package to the workers, once per application, so that they need not have it installed."""
    _send_code(spark.sparkContext.applicationId)


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="reelrank-", dir="/tmp")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session that names none may still run on a local master, where one
    machine reads and writes everything: it gets a fresh temporary folder. On
    a cluster that folder would be a different one on every machine, so the
    missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return _local_root()
    raise RuntimeError("spark.checkpoint.dir is not set; jobs on a cluster need a shared folder to write to")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, removed when the application ends."""
    path = f"{checkpoint_root(spark).rstrip('/')}/reelrank/{job}/{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back.

    Reading back cuts the lineage: later stages start from the written
    files instead of recomputing the plan that produced them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def listed(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def scratch_table(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh run folder of ``job`` and read back."""
    return write_table(df, run_folder(df.sparkSession, job))
