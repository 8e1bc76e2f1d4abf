"""Backfills: typed transactions requested for publication on the input topic.

A request is one (batch_id, row_no); a batch loaded twice repeats its rows
verbatim, so requests are taken once. A request without a transaction id is
rejected with a reason instead of being published; keys are published as
given, ``bad`` included, and a null key publishes a keyless record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.functions.wire import encode_frame
from keyroute.operators.decode import INPUT_SCHEMA_ID, INPUT_TOPIC
from keyroute.operators.positions import DEFAULT_BLOCK_SIZE, number_rows
from keyroute.sources.tables import read_written
from keyroute.sources.topics import TOPIC_RECORD_SCHEMA

MISSING_TXN_ID = "missing_txn_id"
REQUEST = ("batch_id", "row_no")

# Published records have the topic's layout, and name the request they came from.
PUBLISHED_SCHEMA = f"{TOPIC_RECORD_SCHEMA}, batch_id BIGINT, row_no INT"


def backfill_rejects(requests: DataFrame) -> DataFrame:
    """Requests refused for publication, with the reason."""
    refused = requests.where(F.col("txn_id").isNull()).dropDuplicates(REQUEST)
    return refused.select(*REQUEST, "key", F.lit(MISSING_TXN_ID).alias("reason"))


def _homes(records: DataFrame) -> DataFrame:
    """(key, home): the partition of every key that has exactly one, combined map-side."""
    homes = records.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("partition").alias("home"), F.max("partition").alias("__other"))
    return homes.where(F.col("home") == F.col("__other")).drop("__other")


def position_requests(requests: DataFrame, records: DataFrame, partitions: int, schema_id: int = INPUT_SCHEMA_ID) -> DataFrame:
    """Topic records for every request with a transaction id, placed behind the topic's ``records``.

    A key stays in the partition it has; keys without one, or with several,
    and keyless requests are spread by hash over ``partitions``. Within a
    partition, a batch's requests keep the order of their rows.
    """
    accepted = requests.where(F.col("txn_id").isNotNull()).dropDuplicates(REQUEST).withColumn("key", F.col("key").cast("binary"))
    spread = F.when(F.col("key").isNull(), F.xxhash64(*REQUEST)).otherwise(F.xxhash64("key"))
    placed = accepted.join(_homes(records), "key", "left").withColumn(
        "partition", F.coalesce("home", F.pmod(spread, F.lit(partitions)).cast("int"))
    )
    blocks = placed.withColumn("__block", F.floor(F.col("row_no") / DEFAULT_BLOCK_SIZE))
    numbered = number_rows(blocks, "partition", ["batch_id", "__block"], ["row_no"], "__number")
    ends = records.groupBy("partition").agg((F.max("offset") + 1).alias("__end"))
    return numbered.join(ends, "partition", "left").select(
        "key",
        encode_frame(schema_id, F.col("txn_id")).alias("value"),
        F.lit(INPUT_TOPIC).alias("topic"),
        "partition",
        (F.coalesce("__end", F.lit(0)) + F.col("__number")).alias("offset"),
        F.col("requested_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast("array<struct<key: string, value: binary>>").alias("headers"),
        *REQUEST,
    )


def publish_requests(requests: DataFrame, folder: str, landed: DataFrame | None = None, partitions: int = 12) -> DataFrame:
    """Append requests to a topic folder as framed records; returns all that the folder holds.

    ``landed`` are the topic's records outside the folder, if any. Requests
    that the folder already holds are left out, so publishing again, in parts
    or after a stop, adds no second record. One job at a time may publish to
    a folder.
    """
    held = read_written(requests.sparkSession, folder, PUBLISHED_SCHEMA)
    places = held.select("key", "partition", "offset")
    if landed is not None:
        places = places.union(landed.select("key", "partition", "offset"))
    new = requests.join(held.select(*REQUEST), list(REQUEST), "left_anti")
    position_requests(new, places, partitions).write.mode("append").parquet(folder)
    return read_written(requests.sparkSession, folder, PUBLISHED_SCHEMA)
