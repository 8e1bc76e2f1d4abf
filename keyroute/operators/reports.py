"""Reports over the topics: input health, key distribution, duplicates, reconciliation.

All of them aggregate with functions Spark combines map-side (counts, sums,
min/max, HyperLogLog sketches), so a hot key or a large group of copies is
folded into one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyroute.functions.keys import is_near_bad_key
from keyroute.functions.wire import decode_frame, schema_id, utf8_text
from keyroute.operators.decode import FAILURE_TOPIC, INPUT_SCHEMA_ID, output_schema_id
from keyroute.operators.routing import CHARGE, FAILED, QUARANTINE
from keyroute.sources.topics import distinct_records


def decode_error_summary(txns: DataFrame) -> DataFrame:
    """Unreadable records per (partition, decode_error), from distinct decoded transactions."""
    return (
        txns.where(F.col("decode_error").isNotNull())
        .groupBy("src_partition", "decode_error")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def schema_id_usage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Records per (topic, schema id in the frame header), with the registered subject.

    ``records`` holds records of any topics, copies included; each
    (topic, partition, offset) counts once. Frames shorter than a header or
    with a non-zero magic byte are left out. The schema id is read before
    copies are dropped (copies share their bytes), so that shuffle carries
    four bytes per record instead of the frame. The registry is joined after
    aggregation, so it meets one row per (topic, schema id).
    """
    position = ("topic", "partition", "offset")
    framed = records.select(*position, schema_id(F.col("value")).alias("schema_id")).where(
        F.col("schema_id").isNotNull()
    )
    counted = (
        distinct_records(framed, position)
        .groupBy("topic", "schema_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    subjects = registry.select("schema_id", "subject", "version")
    return counted.join(subjects, "schema_id", "left").select("topic", "schema_id", "subject", "version", "records")


def routing_counts_by_partition(routed: DataFrame) -> DataFrame:
    """Charges, failures and quarantined records per input partition."""
    route = F.col("route")
    return routed.groupBy("src_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(route == CHARGE).alias("charges"),
        F.count_if(route == FAILED).alias("failures"),
        F.count_if(route == QUARANTINE).alias("quarantined"),
    )


def hourly_route_counts(routed: DataFrame) -> DataFrame:
    """Routed records per hour of their own create time (UTC) and route."""
    # By arithmetic: date_trunc would follow the session's time zone.
    micros = F.unix_micros(F.col("ts"))
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    return routed.groupBy(hour.alias("hour"), "route").agg(F.count(F.lit(1)).alias("records"))


def hot_keys_top_k(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most distinct records and their share of all records.

    Ranked by records descending, then key bytes ascending. The share's
    divisor counts records without looking at their keys.
    """
    per_key = txns.groupBy("key_bytes").agg(F.count(F.lit(1)).alias("records"))
    total = txns.agg(F.count(F.lit(1)))
    order = [F.col("records").desc(), F.col("key_bytes").asc()]
    top = per_key.where(F.col("key_bytes").isNotNull()).orderBy(*order).limit(k)
    # The ranking window has no partition, but it only ever sees the k rows kept above.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("key_bytes").alias("key"),
        utf8_text(F.col("key_bytes")).alias("key_text"),
        "records",
        (F.col("records") / total.scalar()).cast("double").alias("share"),
    )


def key_cardinality_estimate(records: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys per partition, and its exact distinct record count.

    The estimate is a HyperLogLog++ sketch merged across tasks; a relative
    standard deviation of 1% keeps it well within 5% of the exact count.
    Copies don't change a sketch, so only the exact record count needs
    distinct positions.
    """
    sketches = records.groupBy("partition").agg(
        F.approx_count_distinct("key", rsd=relative_sd).cast("double").alias("distinct_keys_est")
    )
    counts = distinct_records(records.select("partition", "offset")).groupBy("partition").agg(
        F.count(F.lit(1)).alias("records")
    )
    return sketches.join(counts, "partition").select(
        F.col("partition").alias("src_partition"), "distinct_keys_est", "records"
    )


def near_bad_keys(txns: DataFrame) -> DataFrame:
    """Keys that differ from ``bad`` only by edge white space or case, and so pass as charges.

    The key test is a filter before the shuffle, so only near keys are counted.
    """
    return (
        txns.where(is_near_bad_key(F.col("key")))
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("decode_error").isNull()).alias("decodable"),
        )
    )


def double_charge_candidates(charges: DataFrame) -> DataFrame:
    """Transaction ids charged more than once, with how many distinct keys carried them.

    Aggregates first per (txn_id, key), then per txn_id, so one id reused
    under a hot key is still combined map-side; a null key is one key value.
    """
    per_pair = charges.groupBy("txn_id", "key").agg(
        F.count(F.lit(1)).alias("__n"), F.min("ts").alias("__first"), F.max("ts").alias("__last")
    )
    return (
        per_pair.groupBy("txn_id")
        .agg(
            F.sum("__n").alias("charges"),
            F.count(F.lit(1)).alias("keys"),
            F.min("__first").alias("first_ts"),
            F.max("__last").alias("last_ts"),
        )
        .where(F.col("charges") >= 2)
    )


def repeated_deliveries(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Records delivered more than once: equal key and value at several offsets of one topic partition.

    ``inputs`` and ``outputs`` hold distinct records of the input topic and
    of the output topics. Groups are found first; only one row per group is
    then decoded for its txn_id: input records as transactions, output
    records with the full schema of their topic, so a failure frame whose
    error text is cut short gives no txn_id.
    """
    tagged = inputs.withColumn("__input", F.lit(True)).unionByName(outputs.withColumn("__input", F.lit(False)))
    groups = (
        tagged.where(F.col("value").isNotNull())
        .groupBy("__input", "topic", "partition", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
    )
    expected = F.when(F.col("__input"), F.lit(INPUT_SCHEMA_ID)).otherwise(output_schema_id())
    two_fields = ~F.col("__input") & (F.col("topic") == FAILURE_TOPIC)
    decoded = decode_frame(
        groups.withColumn("__id", expected), "value", F.col("__id"), ["txn_id", "__text"], "__err", [None, two_fields]
    )
    return decoded.select(
        "topic", F.col("partition").alias("src_partition"), "key", "value", "copies", "first_offset", "last_offset", "txn_id"
    )


def reconcile_outputs(expected: DataFrame, found: DataFrame) -> DataFrame:
    """(route, key, txn_id) groups whose expected and found counts differ.

    Both sides are stacked and counted in one aggregation, which treats null
    keys as equal without a null-safe join; a side without the group counts 0.
    """
    cols = ["route", "key", "txn_id"]
    stacked = expected.select(*cols, F.lit(1).alias("__e"), F.lit(0).alias("__f")).unionByName(
        found.select(*cols, F.lit(0).alias("__e"), F.lit(1).alias("__f"))
    )
    return (
        stacked.groupBy(*cols)
        .agg(F.sum("__e").cast("bigint").alias("expected"), F.sum("__f").cast("bigint").alias("found"))
        .where(F.col("expected") != F.col("found"))
    )
