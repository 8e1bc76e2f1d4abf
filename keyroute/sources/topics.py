"""Reading topic records, as landed tables or as streams.

A landed topic table has one row per record as a topic reader delivers it:
``key``, ``value`` (both binary), ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType`` and ``headers``. Landing may have written some
records twice; rows that agree on (topic, partition, offset) are copies, so
every job works on distinct records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

TOPIC_RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)

# Record position columns as the jobs name them.
POSITION_COLUMNS = ("src_partition", "src_offset")

_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic table (a Parquet file or folder) as a batch DataFrame."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def stream_topic_files(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """New Parquet files of a landed topic folder as an unbounded stream.

    Files already in the folder are read first, so a fresh checkpoint starts
    from the earliest record; ``file_glob`` narrows which files belong to the
    topic, and ``recursive`` also picks up files in subfolders.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A broker topic as a stream, in the same layout as a landed table.

    Needs the Spark Kafka connector on the classpath. ``starting_offsets`` is
    ``earliest``, ``latest`` or per-partition JSON; a checkpoint, once written,
    takes precedence, which is how a restart resumes.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    for name, value in (options or {}).items():
        reader = reader.option(name, value)
    return reader.load().select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers"
    )


def distinct_records(records: DataFrame, keys: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per record position: landed copies of a record count once.

    Copies agree on every column, so any one of them may stay. The shuffle is
    hashed on the full position, which spreads evenly however skewed the
    record keys are. Copies are rare, so combining them before the shuffle
    would only cost a sort of the whole input; hashing by position first
    leaves one sort, after the shuffle, for both aggregation steps.
    """
    keys = list(keys)
    return records.repartition(*keys).dropDuplicates(keys)


def with_positions(records: DataFrame) -> DataFrame:
    """Rename the reader's position columns to the names the jobs use."""
    return (
        records.withColumnRenamed("partition", "src_partition")
        .withColumnRenamed("offset", "src_offset")
        .withColumnRenamed("timestamp", "ts")
    )


def write_kafka_topic(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Append ``key``/``value`` (and optional ``headers``) rows to a broker topic.

    Rows may carry their own ``topic`` column instead of ``topic``. Needs the
    Spark Kafka connector.
    """
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def drop_stream_copies(records: DataFrame) -> DataFrame:
    """Drop landed copies of a record from a stream, by (partition, offset), however far apart they land.

    The stream remembers the offsets it has seen as one bitmap per partition
    and block of 32,768 offsets: 4 KB of state for as many records. Records
    without an offset have no position to compare and stay.

    Records pass through Python in Arrow batches, where only their bits are
    looked at. Binary columns travel as they are, all others as one JSON text.
    """
    columns = records.schema
    binary = [field.name for field in columns if isinstance(field.dataType, BinaryType)]
    others = [field.name for field in columns if field.name not in binary]
    text = F.to_json(F.struct(*others), {"timestampFormat": _MICROSECONDS})
    placed = records.select(
        F.coalesce("partition", F.lit(-1)).alias("__partition"), F.bitmap_bucket_number("offset").alias("__block"),
        F.coalesce(F.bitmap_bit_position("offset"), F.lit(-1)).alias("__bit"), text.alias("__others"), *binary,
    )
    carried = StructType([StructField("__others", StringType()), *[StructField(name, BinaryType()) for name in binary]])

    def unseen(block: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import numpy as np

        bits = np.zeros(1 << 15, bool)
        if state.exists:
            bits = np.unpackbits(np.frombuffer(state.get[0], np.uint8), bitorder="little").astype(bool)
        for frame in frames:
            own = frame["__bit"].to_numpy()
            kept = (own < 0) | ~(bits[own] | frame["__bit"].duplicated().to_numpy())
            bits[own[own >= 0]] = True
            yield frame.loc[kept, carried.names]
        state.update((np.packbits(bits, bitorder="little").tobytes(),))

    fresh = placed.groupBy("__partition", "__block").applyInPandasWithState(
        unseen, carried, "seen BINARY", "append", GroupStateTimeout.NoTimeout
    )
    parsed = F.from_json("__others", StructType([columns[name] for name in others]), {"timestampFormat": _MICROSECONDS})
    return fresh.withColumn("__others", parsed).select(*[F.col(name if name in binary else f"__others.{name}") for name in columns.names])


def offset_blocks(records: DataFrame, keys: Sequence[str] = ("partition",)) -> DataFrame:
    """The offsets present in a topic table as bitmaps: one row per ``keys`` and ``block`` of 32,768 offsets.

    Copies set the same bit. Each task sends one bitmap per block, so what is
    shuffled doesn't grow with the records.
    """
    return records.where(F.col("partition").isNotNull() & F.col("offset").isNotNull()).groupBy(
        *keys, F.bitmap_bucket_number("offset").alias("block")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("present"))
