"""Watching a running service: transactions that it left without an answer for too long.

The service commits a position once the outputs of all earlier records are
written, so a commit answers every record before it. Records and commits are
landed by two streams; a check then compares them and appends what it finds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyroute.operators.decode import INPUT_TOPIC, transactions
from keyroute.operators.positions import DEFAULT_BLOCK_SIZE, prior_max
from keyroute.sources.tables import read_written
from keyroute.streaming.tables import start_landing

COMMIT_SCHEMA = "commit_id BIGINT, group_id STRING, topic STRING, partition INT, committed_offset BIGINT, committed_at TIMESTAMP"
TRANSACTION_SCHEMA = "src_partition INT, src_offset BIGINT, key STRING, txn_id STRING, ts TIMESTAMP"
_POSITION = ["src_partition", "src_offset"]


def start_watch(records: DataFrame, commits: DataFrame, group_id: str, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two streams that land readable transactions and one group's commits under ``root``."""
    decoded = transactions(records)
    readable = decoded.where(F.col("decode_error").isNull()).select(*_POSITION, "key", "txn_id", "ts")
    own = commits.where((F.col("group_id") == group_id) & (F.col("topic") == INPUT_TOPIC))
    return [
        start_landing(readable, f"{root}/transactions", f"{root}/checkpoints/transactions", available_now),
        start_landing(own, f"{root}/commits", f"{root}/checkpoints/commits", available_now),
    ]


def unanswered(landed: DataFrame, commits: DataFrame, seconds: int = 600) -> DataFrame:
    """Landed transactions that no commit beyond their offset answered within ``seconds`` of their creation.

    Copies count once. A later commit further back takes no answer back, and
    partitions without commits have no answers. Commits and transactions are
    lined up from the last offset to the first, in blocks, so that the earliest
    commit beyond each transaction is what came before it.
    """
    # A commit at an offset doesn't answer that offset itself, so it sorts just after it.
    asked = landed.dropDuplicates(_POSITION).select("*", (-2 * F.col("src_offset")).alias("place"), F.lit(None).cast("bigint").alias("early"))
    answers = commits.select(
        F.col("partition").alias("src_partition"), (1 - 2 * F.col("committed_offset")).alias("place"),
        (-F.unix_micros("committed_at")).alias("early"),
    )
    both = asked.unionByName(answers, allowMissingColumns=True)
    block = F.floor(F.col("place") / (2 * DEFAULT_BLOCK_SIZE))
    placed = prior_max(both, ["src_partition"], F.col("place"), F.col("early"), block, "earliest")
    deadline = F.unix_micros("ts") + seconds * 1_000_000
    late = F.col("earliest").isNull() | (-F.col("earliest") > deadline)
    return placed.where(F.col("src_offset").isNotNull() & late).select(*landed.columns)


def append_unanswered(spark: SparkSession, root: str, seconds: int = 600, until: dt.datetime | None = None) -> DataFrame:
    """Append newly found unanswered transactions to ``root``'s table, once each; returns the whole table.

    While the streams run, pass as ``until`` a time up to which all commits
    have landed: transactions whose time to be answered ends later are left for
    the next check. Without it, every landed transaction is judged. One check at a time may run.
    """
    landed = read_written(spark, f"{root}/transactions", TRANSACTION_SCHEMA)
    if until is not None:
        landed = landed.where(F.col("ts") <= F.lit(until - dt.timedelta(seconds=seconds)))
    found = unanswered(landed, read_written(spark, f"{root}/commits", COMMIT_SCHEMA), seconds)
    before = read_written(spark, f"{root}/unanswered", TRANSACTION_SCHEMA).select(*_POSITION)
    found.join(before, _POSITION, "left_anti").write.mode("append").parquet(f"{root}/unanswered")
    return read_written(spark, f"{root}/unanswered", TRANSACTION_SCHEMA)
