"""Sessions and the shared folder that jobs write checkpoints and outputs to."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings the jobs rely on: UTC for timestamps, adaptive execution
# for runtime re-planning (partition coalescing, skew splitting, broadcast
# joins chosen from measured sizes).
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **_STATE_ON_DISK,
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20, min_partitions: int = 8) -> dict[str, str]:
    """Shuffle sizing for an input of ``input_bytes``: about ``partition_bytes`` per shuffle partition.

    Adaptive execution starts from that many partitions and coalesces small
    ones, splits skewed ones, and targets the same size for both, so tasks
    fit executor memory at any scale. Input splits stay at 128 MB.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
    }


def build_session(app_name: str = "keyroute", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs: the session's ``spark.checkpoint.dir``.

    On a cluster it must be set, since every executor has to reach it. Only a
    local session without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="keyroute-")
    context.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(shared_root(spark), "keyroute", job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def state_partitions(spark: SparkSession) -> int:
    """Shuffle partitions for a new stateful stream: twice the cluster's cores, at least 8.

    A stream fixes this number in its checkpoint when it first starts, and
    adaptive execution can't change it later, so it follows the cluster
    rather than a batch-tuned session setting.
    """
    return max(8, 2 * spark.sparkContext.defaultParallelism)


def stream_conf(spark: SparkSession) -> dict[str, str]:
    """Settings to start a stateful stream with: state on disk, in partitions sized to the cluster.

    A session that sets ``keyroute.state.partitions`` decides their number itself.
    """
    partitions = spark.conf.get("keyroute.state.partitions", None) or str(state_partitions(spark))
    return {"spark.sql.shuffle.partitions": partitions, **_STATE_ON_DISK}


@contextmanager
def scoped_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Set session settings for the duration of a block, then put the old values back.

    A streaming query copies the session's settings when it starts, so
    starting it inside the block is enough.
    """
    old = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
