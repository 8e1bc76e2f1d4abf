"""Read positions: committed offsets, start positions, lag and ordering checks.

Questions of the form "what came before this record in its partition" are
answered without a window over a whole topic partition, which would put every
record of a partition, or of a hot partition, into one task. Records are cut
into blocks of consecutive offsets instead (at most ``block_size`` records
each, since offsets are distinct): a window runs within each block, and a
second, small window over per-block summaries carries what came before the
block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16


def prior_max(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: Column,
    value_col: Column,
    block_col: Column,
    out_col: str,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among earlier rows of the same partition.

    Rows are ordered by ``order_col``, which must be unique within a
    partition (after dropping copies by ``distinct_on``, if given);
    ``block_col`` must not decrease along that order. Null when no earlier
    row exists. Rows are hashed once by partition and block: the copy
    removal, the window within each block and the per-block maxima all use
    that one shuffle, and only the small per-block summary is shuffled again.
    """
    blk = "__blk"
    spread = df.withColumn(blk, block_col).repartition(*partition_cols, blk)
    if distinct_on:
        spread = spread.dropDuplicates([*partition_cols, blk, *distinct_on])
    per_block = spread.groupBy(*partition_cols, blk).agg(F.max(value_col).alias("__bmax"))
    earlier_blocks = Window.partitionBy(*partition_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(*partition_cols, blk, F.max("__bmax").over(earlier_blocks).alias("__before"))
    earlier_rows = Window.partitionBy(*partition_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = spread.withColumn("__within", F.max(value_col).over(earlier_rows))
    joined = rows.join(per_block, [*partition_cols, blk], "left")
    return joined.withColumn(out_col, F.greatest("__within", "__before")).drop(blk, "__within", "__before")


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per (group_id, topic, partition): greatest committed_at, then commit_id."""
    last = F.max_by(
        F.struct("committed_offset", "committed_at", "commit_id"), F.struct("committed_at", "commit_id")
    ).alias("__last")
    return commits.groupBy("group_id", "topic", "partition").agg(last).select(
        "group_id", "topic", "partition", "__last.committed_offset", "__last.committed_at", "__last.commit_id"
    )


def group_start_offsets(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Per partition, where a consumer group resumes: the offset of its latest commit.

    A commit that moved backward still counts; partitions without commits
    are absent. Returns (src_partition, start_offset).
    """
    own = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    return latest_commits(own).select(
        F.col("partition").alias("src_partition"), F.col("committed_offset").alias("start_offset")
    )


def timestamp_start_offsets(records: DataFrame, since) -> DataFrame:
    """Per partition, the first offset whose timestamp is at or after ``since``.

    Partitions with no such record are absent. Returns (src_partition, start_offset).
    """
    return (
        records.where(F.col("timestamp") >= F.lit(since))
        .groupBy("partition")
        .agg(F.min("offset").alias("start_offset"))
        .withColumnRenamed("partition", "src_partition")
    )


def collect_start_offsets(starts: DataFrame) -> dict[int, int]:
    """Start positions as {partition: offset}, fixed at the moment the job starts: one entry per topic partition."""
    rows = starts.select("src_partition", "start_offset").collect()
    return {int(r["src_partition"]): int(r["start_offset"]) for r in rows}


def after_start_offsets(records: DataFrame, starts: dict[int, int], unlisted: str = "all") -> DataFrame:
    """Topic records at or after their partition's start offset, from fixed start positions.

    A narrow filter with the positions as a literal map: no join, no shuffle,
    and the same positions for every micro-batch of a stream. It works on the
    records as read, so skipped ones reach neither a shuffle nor a stream's
    state. Partitions without a start are read whole (``unlisted`` is ``all``)
    or not at all (``none``).
    """
    if unlisted not in ("all", "none"):
        raise ValueError(f"unlisted must be 'all' or 'none', not {unlisted!r}")
    if not starts:
        return records if unlisted == "all" else records.where(F.lit(False))
    pairs = [F.lit(v) for item in sorted(starts.items()) for v in (item[0], item[1])]
    start = F.element_at(F.create_map(*pairs), F.col("partition"))
    if unlisted == "all":
        return records.where(start.isNull() | (F.col("offset") >= start))
    return records.where(F.col("offset") >= start)


def kafka_starting_offsets(topic: str, starts: dict[int, int]) -> str:
    """Start positions as the JSON a broker source takes for ``startingOffsets``."""
    import json

    return json.dumps({topic: {str(p): o for p, o in sorted(starts.items())}})


def number_rows(
    rows: DataFrame, partition: str, blocks: Sequence[str], order: Sequence[str], out_col: str, distinct_on: Sequence[str] = ()
) -> DataFrame:
    """Add ``out_col``: each row's number, from 0, in its ``partition``, ordered by ``blocks`` and then ``order``.

    Rows are numbered within their block and the sizes of earlier blocks
    added, so that no partition has to fit one task. ``distinct_on`` drops
    copies within a block first, on the same shuffle.
    """
    keys = [partition, *blocks]
    spread = rows.repartition(*keys)
    if distinct_on:
        spread = spread.dropDuplicates([*keys, *distinct_on])
    earlier = Window.partitionBy(partition).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    before = sizes.select(*keys, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    numbered = spread.withColumn("__within", within).join(before, keys)
    return numbered.withColumn(out_col, F.col("__before") + F.col("__within") - 1).drop("__before", "__within")


def consumer_lag(commits: DataFrame, records: DataFrame, topic: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """How far each consumer group is behind on each partition of ``topic``.

    ``lag_records`` counts distinct records at or after the committed offset;
    ``offset_lag`` is the distance to one past the last offset, at least 0, and
    null for a partition without records.
    Positions are hashed once by partition and block of offsets: copies are
    dropped there, records are counted per block without another shuffle,
    and only the block holding a commit is scanned record by record. Later
    blocks are added up once per partition, however many groups read it.
    """
    latest = latest_commits(commits.where(F.col("topic") == topic)).select(
        "group_id", "partition", "committed_offset"
    )
    # Positions are never null; saying so up front keeps both uses of them
    # identical, so Spark reads and shuffles them once.
    present = records.where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
    positions = (
        present.select("partition", "offset")
        .withColumn("__blk", F.floor(F.col("offset") / block_size))
        .repartition("partition", "__blk")
        .dropDuplicates(["partition", "__blk", "offset"])
    )
    per_block = positions.groupBy("partition", "__blk").agg(
        F.count(F.lit(1)).alias("__n"), F.max("offset").alias("__last")
    )
    ends = per_block.groupBy("partition").agg((F.max("__last") + 1).alias("end_offset"))
    marked = latest.withColumn("__cblk", F.floor(F.col("committed_offset") / block_size))
    # A commit's own block may hold no records; it gets a place in the running sum all the same.
    committed = marked.select("partition", F.col("__cblk").alias("__blk"), F.lit(0).cast("bigint").alias("__n"))
    blocks = per_block.select("partition", "__blk", "__n").unionByName(committed).groupBy("partition", "__blk").agg(F.sum("__n").alias("__n"))
    later = Window.partitionBy("partition").orderBy(F.desc("__blk")).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = blocks.select("partition", F.col("__blk").alias("__cblk"), F.sum("__n").over(later).alias("__later"))
    same_block = (
        marked.join(positions, (marked["partition"] == positions["partition"]) & (marked["__cblk"] == positions["__blk"]))
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy(marked["group_id"], marked["partition"])
        .agg(F.count(F.lit(1)).alias("__same"))
    )
    out = (
        marked.join(ends, "partition", "left")
        .join(later_blocks, ["partition", "__cblk"], "left")
        .join(same_block, ["group_id", "partition"], "left")
    )
    return out.select(
        "group_id",
        "partition",
        "committed_offset",
        "end_offset",
        (F.coalesce("__later", F.lit(0)) + F.coalesce("__same", F.lit(0))).cast("bigint").alias("lag_records"),
        F.when(
            F.col("end_offset").isNotNull(), F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0))
        ).alias("offset_lag"),
    )


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backward, with the offset before.

    Commits are ordered per (group_id, topic, partition) by committed_at,
    then commit_id; the previous commit is found per day of commits, then
    across days.
    """
    order = F.struct("committed_at", "commit_id")
    value = F.struct("committed_at", "commit_id", "committed_offset")
    # The grouping columns are never null; saying so up front keeps both
    # uses of the commits identical, so Spark reads and shuffles them once.
    present = commits.where(
        F.col("group_id").isNotNull() & F.col("topic").isNotNull() & F.col("partition").isNotNull()
    )
    with_prev = prior_max(
        present,
        ["group_id", "topic", "partition"],
        order,
        value,
        F.date_trunc("day", F.col("committed_at")),
        "__prev",
    )
    return with_prev.where(F.col("committed_offset") < F.col("__prev.committed_offset")).select(
        "commit_id",
        "group_id",
        "topic",
        "partition",
        F.col("__prev.committed_offset").alias("previous_offset"),
        "committed_offset",
        "committed_at",
    )


def out_of_order_records(records: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Records created earlier than some record before them in their partition."""
    # Positions are never null; saying so up front keeps both uses of the
    # records identical, so Spark reads and shuffles them once.
    present = records.where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
    with_prior = prior_max(
        present.select("partition", "offset", "timestamp"),
        ["partition"],
        F.col("offset"),
        F.col("timestamp"),
        F.floor(F.col("offset") / block_size),
        "max_prior_ts",
        distinct_on=["offset"],
    )
    late = with_prior.where(F.col("timestamp") < F.col("max_prior_ts"))
    return late.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("ts"),
        "max_prior_ts",
        ((F.unix_micros("max_prior_ts") - F.unix_micros("timestamp")) / 1e6).alias("lateness_seconds"),
    )
