"""Streams that maintain tables: the raw landing table, the latest record per key, and the charge ledger.

Each stream only appends, through Spark's file sink, whose log makes a restart
add nothing twice and hides what an interrupted batch left behind. What a table
keeps of its rows is worked out when it is read, with map-side aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyroute.functions.wire import decode_registered_frame, schema_id, utf8_text
from keyroute.operators.compaction import compact_topic_snapshot
from keyroute.operators.decode import CHARGE_TOPIC, output_records
from keyroute.session import scoped_conf, stream_conf
from keyroute.sources.registry import subject_layouts
from keyroute.sources.tables import read_written
from keyroute.sources.topics import distinct_records, drop_stream_copies, with_positions

LANDING_COLUMNS = ("src_partition", "src_offset", "key", "value", "ts", "headers")
_KEYED_SCHEMA = "partition INT, key BINARY, offset BIGINT, value BINARY, timestamp TIMESTAMP"
_CHARGE_SCHEMA = "key BINARY, txn_id STRING, decode_error STRING, src_partition INT, src_offset BIGINT, ts TIMESTAMP"


def landing_rows(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records as landed: position, key and value bytes, time and headers, nothing decoded.

    Copies are dropped as in :func:`keyroute.sources.topics.drop_stream_copies`.
    """
    if dedupe:
        records = drop_stream_copies(records)
    return records.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "key",
        "value",
        F.col("timestamp").alias("ts"),
        "headers",
    )


def start_landing(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to a Parquet table; the checkpoint makes a restart add only new records."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with scoped_conf(rows.sparkSession, stream_conf(rows.sparkSession)):
        return writer.start(output)


def start_key_snapshot(records: DataFrame, changes: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the keyed records of an input stream to the table behind a key snapshot. Records without a key are ignored."""
    keyed = records.where(F.col("key").isNotNull()).select("partition", "key", "offset", "value", "timestamp")
    return start_landing(keyed, changes, checkpoint, available_now)


def read_key_snapshot(spark: SparkSession, changes: str) -> DataFrame:
    """The latest transaction of each key and partition, without deleted keys, as of the last committed batch.

    The greatest offset decides, so neither the order of arrival nor records
    that landed twice matter, and an older record that arrives late can't bring
    a deleted key back.
    """
    return compact_topic_snapshot(read_written(spark, changes, _KEYED_SCHEMA))


def start_charge_ledger(records: DataFrame, charges: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the decoded charges of an output-topic stream to the table behind a ledger."""
    decoded = output_records(records.where(F.col("topic") == CHARGE_TOPIC))
    columns = [F.col("key_bytes").alias("key"), *StructType.fromDDL(_CHARGE_SCHEMA).names[1:]]
    return start_landing(decoded.select(*columns), charges, checkpoint, available_now)


def read_charge_ledger(spark: SparkSession, charges: str) -> DataFrame:
    """One row per charge, by key bytes and transaction id, with its earliest time, however often it was delivered."""
    readable = read_written(spark, charges, _CHARGE_SCHEMA).where(F.col("decode_error").isNull())
    return readable.groupBy("key", "txn_id").agg(F.min("ts").alias("ts"))


def read_charge_quarantine(spark: SparkSession, charges: str) -> DataFrame:
    """Records on the charge topic that can't be decoded: position, reason and time, once each."""
    unreadable = read_written(spark, charges, _CHARGE_SCHEMA).where(F.col("decode_error").isNotNull())
    return unreadable.select("src_partition", "src_offset", "key", "decode_error", "ts").dropDuplicates(["src_partition", "src_offset"])


def typed_rows(records: DataFrame, registry: DataFrame, subject: str) -> DataFrame:
    """Records with a column for every field that any registered version of ``subject`` has.

    ``schema_version`` is the version a record was written with. Fields that its
    version lacks are null. Records that can't be decoded keep their row, with
    ``decode_error`` naming the reason. Copies are dropped as in :func:`landing_rows`.
    """
    layouts = subject_layouts(registry, subject)
    own = registry.where(F.col("subject") == subject).select("schema_id", "version")
    versions = {int(row["schema_id"]): int(row["version"]) for row in own.collect()}
    # In the order in which the versions brought them in.
    fields = list(dict.fromkeys(name for number in sorted(layouts, key=versions.get) for name, _ in layouts[number]))
    placed = with_positions(drop_stream_copies(records) if records.isStreaming else distinct_records(records))
    framed = placed.select("src_partition", "src_offset", F.col("key").alias("key_bytes"), "value", "ts")
    decoded = decode_registered_frame(framed, "value", layouts, *fields)
    by_id = F.create_map(*[F.lit(number) for pair in versions.items() for number in pair])
    version = F.when(F.col("decode_error").isNull(), F.element_at(by_id, schema_id(F.col("value")))).alias("schema_version")
    return decoded.select("src_partition", "src_offset", utf8_text(F.col("key_bytes")).alias("key"), version, *fields, "ts", "decode_error")
