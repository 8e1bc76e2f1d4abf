"""Copying a topic to a deployment with other partitions and another schema registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.functions.wire import frame_header, header_error, schema_id
from keyroute.operators.positions import DEFAULT_BLOCK_SIZE, number_rows


def matching_schema_ids(registry: DataFrame, target: DataFrame) -> dict[int, int]:
    """For each schema id, the least id in ``target`` with the same subject and schema text.

    Both registries are small tables of schemas; a job fixes the ids when it starts.
    """
    same = registry.select("subject", "schema_text", F.col("schema_id").alias("old")).join(
        target.select("subject", "schema_text", F.col("schema_id").alias("new")), ["subject", "schema_text"]
    )
    return {int(row["old"]): int(row["new"]) for row in same.groupBy("old").agg(F.min("new").alias("new")).collect()}


def _reject_reason(value: Column, ids: dict[int, int]) -> Column:
    """Why a value can't be carried over; null for null values, which are tombstones."""
    own = schema_id(value, signed=False)
    known = F.when(own.isin(list(ids)), own) if ids else F.lit(None).cast("bigint")
    return F.when(value.isNotNull(), header_error(value, known))


def rejected_records(records: DataFrame, ids: dict[int, int]) -> DataFrame:
    """Distinct records whose value has no matching schema in the new registry, with the reason."""
    reason = _reject_reason(F.col("value"), ids)
    return records.withColumn("reason", reason).where(F.col("reason").isNotNull()).dropDuplicates(["partition", "offset"])


def migrate_records(records: DataFrame, ids: dict[int, int], partitions: int) -> DataFrame:
    """The distinct records as an empty topic with ``partitions`` partitions takes them.

    The schema id in each value is replaced by its match in ``ids``; all other
    bytes stay. All records of a key go to one partition, where those from one
    old partition keep their order. Keyless records are spread by position.
    The result has the topic's layout, with the old position as
    ``src_partition`` and ``src_offset``.
    """
    value = F.col("value")
    header = F.lit(None).cast("binary")
    for old, new in ids.items():
        header = F.when(schema_id(value, signed=False) == old, frame_header(new)).otherwise(header)
    spread = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    moved = records.where(_reject_reason(value, ids).isNull()).select(
        "key",
        F.concat(header, F.substring(value, 6, F.octet_length(value))).alias("value"),
        "topic",
        F.pmod(spread, F.lit(partitions)).cast("int").alias("new_partition"),
        "timestamp",
        "timestampType",
        "headers",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.floor(F.col("offset") / DEFAULT_BLOCK_SIZE).alias("__block"),
    )
    numbered = number_rows(moved, "new_partition", ["src_partition", "__block"], ["src_offset"], "offset", distinct_on=["src_offset"])
    return numbered.withColumnRenamed("new_partition", "partition").drop("__block")
