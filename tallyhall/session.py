"""Where jobs keep intermediate and scratch tables.

Lineage is cut with reliable checkpoints or written tables in the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a local session without one gets a fresh folder,
so a cluster job never writes scratch data to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhall-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the checkpoint folder for one run's tables; nothing is created until written."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return a scan of it, cutting the lineage.

    Unlike an eager ``checkpoint()`` of an unpersisted plan, the plan runs once; the written table survives the loss
    of any executor.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def balanced(df: DataFrame, *columns: str) -> DataFrame:
    """Group rows by the given (partition) columns before a partitioned write, so each folder gets few, similar-sized
    files; adaptive execution splits a hot group across tasks and merges small ones."""
    return df.hint("rebalance", *columns)


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes``: shuffles start with one partition per
    ``partition_bytes`` of input so no task outgrows executor memory, and adaptive execution merges the small ones,
    splits skewed join partitions and rebalances partitioned writes. Apply them when building the session.
    """
    partitions = max(8, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
