"""Decoding topic records into typed rows.

Input records carry a one-field transaction frame; the service's two outputs
carry a charge frame (``txn_id``) and a failure frame (``txn_id``, ``error``).
Decoding never drops a record: a value that can't be read keeps its row, with
null fields and a ``decode_error`` naming the reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.functions.wire import decode_frame, decode_registered_frame, utf8_text
from keyroute.sources.topics import with_positions

# Topic names and registered schema ids of the service.
INPUT_TOPIC = "transaction-topic"
CHARGE_TOPIC = "charge-topic"
FAILURE_TOPIC = "failed-transactions"
INPUT_SCHEMA_ID = 101
CHARGE_SCHEMA_ID = 205
FAILURE_SCHEMA_ID = 206

# What input frames may be written with: one id of the plain transaction
# schema, or the field layout of every accepted id.
InputSchemas = int | Mapping[int, Sequence[tuple[str, str]]]


def transactions(records: DataFrame, schema_id: InputSchemas = INPUT_SCHEMA_ID, key_text: bool = True) -> DataFrame:
    """Decode input-topic records (batch or stream) row by row.

    Returns the record position, ``key_bytes`` and its text ``key`` (unless
    ``key_text`` is False), the raw ``value``, ``txn_id``, ``decode_error``,
    ``ts`` and ``headers``. Copies are not removed here; see
    :func:`distinct_transactions`.
    """
    df = with_positions(records).withColumnRenamed("key", "key_bytes")
    if key_text:
        df = df.withColumn("key", utf8_text(F.col("key_bytes")))
    if isinstance(schema_id, int):
        return decode_frame(df, "value", schema_id, ["txn_id"])
    return decode_registered_frame(df, "value", schema_id, "txn_id")


def distinct_transactions(records: DataFrame, schema_id: InputSchemas = INPUT_SCHEMA_ID) -> DataFrame:
    """:func:`transactions` over distinct records: one row per (partition, offset).

    Records are decoded before copies are dropped. The aggregate that drops
    them then sits between the decoding and any filter on its results, so
    the optimizer filters on the decoded columns instead of copying the whole
    decoding expression into the filter condition. Decoding runs at the
    scan, so the shuffle by position carries only the decoded columns a
    query uses (a report of decode errors shuffles no frames), and the
    aggregate reuses that partitioning. The key text is derived last.
    """
    decoded = transactions(records, schema_id, key_text=False)
    spread = decoded.repartition("src_partition", "src_offset")
    distinct = spread.dropDuplicates(["src_partition", "src_offset"])
    return distinct.withColumn("key", utf8_text(F.col("key_bytes")))


def decode_transactions(records: DataFrame) -> DataFrame:
    """Typed input transactions, one row per distinct record, undecodable ones kept."""
    return distinct_transactions(records).select(
        "src_partition", "src_offset", "key", "txn_id", "decode_error", "ts"
    )


def output_schema_id(topic: str = "topic") -> Column:
    """The schema id each output topic must carry; null on other topics."""
    return (
        F.when(F.col(topic) == CHARGE_TOPIC, F.lit(CHARGE_SCHEMA_ID))
        .when(F.col(topic) == FAILURE_TOPIC, F.lit(FAILURE_SCHEMA_ID))
    )


def output_records(records: DataFrame) -> DataFrame:
    """Decode charge and failure topic records row by row.

    A failure frame holds ``txn_id`` then ``error``; a charge frame only
    ``txn_id``, so ``error`` is null on charges. Both fields are null when the
    frame doesn't match its topic's schema.
    """
    df = with_positions(records).withColumnRenamed("key", "key_bytes")
    df = df.withColumn("key", utf8_text(F.col("key_bytes")))
    is_failure = F.col("topic") == FAILURE_TOPIC
    return decode_frame(df, "value", output_schema_id(), ["txn_id", "error"], present=[None, is_failure])


def distinct_output_records(records: DataFrame) -> DataFrame:
    """:func:`output_records` over distinct records, decoded at the scan, before copies are dropped."""
    spread = output_records(records).repartition("topic", "src_partition", "src_offset")
    return spread.dropDuplicates(["topic", "src_partition", "src_offset"])


def decode_sink_records(records: DataFrame) -> DataFrame:
    """Typed charge and failure records, one row per distinct (topic, partition, offset)."""
    return distinct_output_records(records).select(
        "topic", "src_partition", "src_offset", "key", "txn_id", "error", "decode_error", "ts"
    )
