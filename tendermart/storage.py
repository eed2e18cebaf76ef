"""Shared folders for intermediate tables.

A stage that later stages read more than once is written as a Parquet table
and read back. That cuts lineage: the stage runs once, and after the loss of
an executor only the work since the last written table is repeated.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which the Spark driver and all
    executors share. Where it is unset, a local master gets a new temporary
    folder; a cluster is an error, since its machines share no such folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="tendermart-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """The results of steps that do not need each other, in their order. Each submits its jobs from a
    thread of its own, so the cores that the last tasks of one step leave idle work on the next."""
    with ThreadPoolExecutor(len(steps)) as threads:
        running = [threads.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


# For tables whose columns are mostly ids, names and other values that seldom repeat: dictionaries of them
# cost more than they save, and Zstandard packs the plain values tighter than Spark's default does with dictionaries.
# Every row is read back, so the smallest and largest value of a column, which would let readers skip rows, are not looked for.
PLAIN_VALUES = {"compression": "zstd", "parquet.enable.dictionary": "false", "parquet.column.statistics.enabled": "false",
                "parquet.size.statistics.enabled": "false"}


class Folder:
    """A folder of written tables that stays. `options` are those of Spark's Parquet writer."""

    def __init__(self, spark: SparkSession, path: str, options: dict[str, str] | None = None) -> None:
        self.spark = spark
        self.path = path
        self.options = options or {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """`df` written as table `name` and read back."""
        df.write.options(**self.options).parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")


class Workspace(Folder):
    """A new folder of written tables; Spark deletes it when the application ends."""

    def __init__(self, spark: SparkSession, label: str, options: dict[str, str] | None = None) -> None:
        super().__init__(spark, f"{shared_root(spark)}/tendermart/{label}-{uuid.uuid4().hex}", options)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(hadoop_path)
        files.deleteOnExit(hadoop_path)
