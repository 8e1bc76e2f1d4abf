"""Capped reads: the first records of a topic by partition and offset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyroute.sources.topics import distinct_records, offset_blocks


def last_position(records: DataFrame, n: int) -> tuple[int, int] | None:
    """The partition and offset of the ``n``-th distinct record; None if there are fewer.

    Records are counted per block of offsets. Only the offsets of the block
    that holds the ``n``-th record are then read one by one.
    """
    counts = offset_blocks(records).select("partition", "block", F.bitmap_count("present").alias("count"))
    # Few rows each: one per topic partition, and one per block of a partition.
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("partition").agg(F.sum("count").alias("total")).withColumn("all", F.lit(0))
    earlier = totals.select("partition", F.coalesce(F.sum("total").over(before("all").orderBy("partition")), F.lit(0)).alias("earlier"))
    within = F.coalesce(F.sum("count").over(before("partition").orderBy("block")), F.lit(0))
    placed = counts.withColumn("within", within).join(earlier, "partition").withColumn("skipped", F.col("within") + F.col("earlier"))
    block = placed.where((F.col("skipped") < n) & (F.col("skipped") + F.col("count") >= n)).first()
    if block is None:
        return None
    own = records.where((F.col("partition") == block["partition"]) & _in_block(F.col("offset"), block["block"]))
    offsets = own.agg(F.sort_array(F.collect_set("offset")).alias("offsets"))
    return block["partition"], offsets.select(F.get("offsets", F.lit(n - block["skipped"] - 1))).first()[0]


def _in_block(offset: Column, block: int) -> Column:
    """Whether an offset belongs to a block of 32,768; blocks end at multiples of that, and 0 has its own."""
    return (offset > (block - 1) * (1 << 15)) & (offset <= block * (1 << 15))


def first_records(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct records by partition, then offset; ``n <= 0`` means no cap.

    The position of the last one is found first, so that the scan reads only
    records up to there. Records without a position aren't counted.
    """
    last = last_position(records, n) if n > 0 else None
    if last is None:
        return distinct_records(records)
    partition, offset = F.col("partition"), F.col("offset")
    return distinct_records(records.where((partition < last[0]) | ((partition == last[0]) & (offset <= last[1]))))
