"""Snapshots of a topic as log compaction leaves it.

Compaction keeps, per partition, the last record of every key; a last record
with a null value (a tombstone) deletes the key. Records without a key are
never kept. Every aggregate here is combined map-side before the shuffle, so a
key holding a large share of the records still costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.functions.wire import utf8_text
from keyroute.operators.decode import output_records, transactions
from keyroute.sources.topics import distinct_records

_LAST_FIELDS = ("offset", "value", "timestamp")


def last_record_per_key(records: DataFrame, group: Sequence[str] = ("partition",)) -> DataFrame:
    """The record with the greatest offset per ``group`` columns and key, tombstones included.

    Copies of a record are identical, so they need not be removed first.
    Returns the group columns, ``key`` and ``offset``, ``value``,
    ``timestamp`` of the last record.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in _LAST_FIELDS]), F.col("offset")).alias("__last")
    return (
        records.where(F.col("key").isNotNull())
        .groupBy(*group, "key")
        .agg(last)
        .select(*group, "key", *[F.col(f"__last.{c}").alias(c) for c in _LAST_FIELDS])
    )


def compact_topic_snapshot(records: DataFrame) -> DataFrame:
    """The input topic after compaction: last decoded record per (partition, key bytes)."""
    live = last_record_per_key(records).where(F.col("value").isNotNull())
    snap = transactions(live.withColumn("topic", F.lit(None).cast("string")))
    return snap.select("src_partition", F.col("key_bytes").alias("key"), "src_offset", "txn_id", "decode_error", "ts")


def compact_output_topics(records: DataFrame) -> DataFrame:
    """The charge and failure topics after compaction: last record per (topic, partition, key bytes)."""
    live = last_record_per_key(records, ("topic", "partition"))
    snap = output_records(live)
    return snap.select(
        "topic", "src_partition", F.col("key_bytes").alias("key"), "src_offset", "txn_id", "error", "decode_error", "ts"
    )


def deleted_keys(records: DataFrame) -> DataFrame:
    """Keys whose last record is a tombstone, with how many records came before it.

    Counting earlier records needs distinct records, so copies are removed
    first by position. Only whether a value is null matters here, so the
    records shrink to a flag before that shuffle; the per-key count and last
    record are then combined map-side.
    """
    keyed = records.where(F.col("key").isNotNull()).select(
        "partition", "key", "offset", "timestamp", F.col("value").isNull().alias("tombstone")
    )
    distinct = distinct_records(keyed)
    last = F.max_by(F.struct("offset", "tombstone", "timestamp"), F.col("offset")).alias("__last")
    per_key = distinct.groupBy("partition", "key").agg(last, F.count(F.lit(1)).alias("__n"))
    return per_key.where(F.col("__last.tombstone")).select(
        F.col("partition").alias("src_partition"),
        "key",
        utf8_text(F.col("key")).alias("key_text"),
        F.col("__last.offset").alias("deleted_offset"),
        F.col("__last.timestamp").alias("ts"),
        (F.col("__n") - 1).alias("earlier_records"),
    )
