"""Session defaults and the shared work folder used for checkpoints and job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Defaults a data team would start from; a cluster's own settings win because
# ``getOrCreate`` keeps an existing session untouched.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state lives in RocksDB on local disk with changelog checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shopgraph", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; keyword args override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session: ``spark.checkpoint.dir``.

    A session on one machine that names none gets a private folder. On a cluster that would put each
    executor's part on its own disk, where no other can read it, so there a missing folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="shopgraph-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class Scratch:
    """Tables that one run writes in the shared folder and needs no longer than its result takes.

    ``write`` cuts the lineage: what it returns reads the written table, which outlives lost executors.
    ``finish`` writes the result and removes the other tables of the run.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.folder = work_dir(spark, name)
        self.tables = 0
        self.dealt: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = self._next_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_dealt(self, df: DataFrame, key: str) -> DataFrame:
        """Write a table in buckets of ``key``: it is shuffled once, not again by every join or grouping on the key."""
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"dealt_{uuid.uuid4().hex}"
        df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).option("path", self._next_path()).saveAsTable(table)
        self.dealt.append(table)
        return self.spark.table(table)

    def _next_path(self) -> str:
        self.tables += 1
        return f"{self.folder}/{self.tables:03}"

    def finish(self, df: DataFrame) -> DataFrame:
        path = work_dir(self.spark, f"{self.name}-result")
        df.write.parquet(path)
        self.clear()
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the tables written so far."""
        while self.dealt:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.dealt.pop()}")
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
