"""Activity over time: bursts of repeated transactions, and the heaviest keys of any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyroute.operators.decode import transactions
from keyroute.sources.topics import distinct_records

_HOUR = 3600
RETRY_HEADER = "retry"

# An hour's summary names the keys that hold at least this share of its records,
# so it never has more than 4,000 of them.
SUMMARY_SHARE = 1 / 4000


def slot(ts: Column, seconds: int) -> Column:
    """The number of the ``seconds``-long slot since 1970 (UTC) that a time falls in, in any session time zone."""
    micros = F.unix_micros(ts)
    length = seconds * 1_000_000
    return F.call_function("div", micros - F.pmod(micros, F.lit(length)), F.lit(length))


def retry_bursts(records: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Runs of at least two records with one transaction id, each less than ``gap_seconds`` after the one before.

    Two records in the same slot of ``gap_seconds`` always belong to the same
    burst. They are therefore folded by id and slot first, map-side, and an id
    that holds much of the topic still meets the window as one row per slot.
    ``marked_retries`` counts the records that their sender marked as a retry.
    Undecodable records are left out, and landed copies count once.
    """
    marked = F.coalesce(F.exists("headers", lambda h: h["key"] == RETRY_HEADER), F.lit(False))
    small = transactions(records, key_text=False).select(
        "src_partition", "src_offset", "txn_id", "decode_error", "ts", marked.alias("marked")
    )
    readable = distinct_records(small, ("src_partition", "src_offset")).where(F.col("decode_error").isNull())
    slots = readable.groupBy("txn_id", slot(F.col("ts"), gap_seconds).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("records"), F.count_if("marked").alias("marked_retries"),
    )
    order = Window.partitionBy("txn_id").orderBy("slot")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(order))
    starts = slots.withColumn("starts", F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    bursts = starts.withColumn("burst", F.sum("starts").over(order)).groupBy("txn_id", "burst").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("records").alias("records"), F.sum("marked_retries").alias("marked_retries"),
    )
    return bursts.where(F.col("records") >= 2).drop("burst")


def hourly_key_summaries(records: DataFrame) -> DataFrame:
    """One row per hour (UTC): ``hour``, its number of ``records``, and its heaviest ``keys`` with their counts.

    Keys below ``SUMMARY_SHARE`` of the hour are left out, which limits a
    summary's size however many keys the hour has. Summaries add up: over any
    hours, a key's counts miss at most that share of all their records. The
    summaries of later arrivals can be appended as further rows of an hour.
    """
    placed = distinct_records(records.select("partition", "offset", "key", "timestamp"))
    per_key = placed.groupBy(slot(F.col("timestamp"), _HOUR).alias("slot"), "key").agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.groupBy("slot").agg(F.sum("n").alias("records"))
    heavy = F.col("key").isNotNull() & (F.col("n") >= SUMMARY_SHARE * F.col("records"))
    kept = per_key.join(totals, "slot").where(heavy).groupBy("slot").agg(
        F.collect_list(F.struct("key", F.col("n").alias("records"))).alias("keys")
    )
    return totals.join(kept, "slot", "left").select(F.timestamp_seconds(F.col("slot") * _HOUR).alias("hour"), "records", "keys")


def heaviest_keys_by_day(summaries: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys that hold at least ``share`` of a day's records (UTC), from hourly summaries alone.

    ``records_est`` is at most ``SUMMARY_SHARE`` of the day's records too low.
    Keys within that distance below ``share`` may be returned as well.
    """
    days = summaries.select(F.date_from_unix_date(slot(F.col("hour"), 24 * _HOUR).cast("int")).alias("day"), "records", "keys")
    totals = days.groupBy("day").agg(F.sum("records").alias("all"))
    counted = days.select("day", F.explode("keys").alias("own")).groupBy("day", "own.key").agg(F.sum("own.records").alias("n"))
    return counted.join(totals, "day").where(F.col("n") >= (share - SUMMARY_SHARE) * F.col("all")).select(
        "day", "key", F.col("n").cast("double").alias("records_est")
    )
