"""Batch queries over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``txn_records``, ``sink_records``, ``txn_lines``, ``txn_backfill``,
``group_offsets``, ``schema_versions``, one ``<name>.parquet`` each) and
returns a DataFrame. Jobs whose work is to produce files (batch routing,
backfill publishing, text exports) write them to a fresh folder under the
session's checkpoint folder. No query pulls table data to the driver; the
capped read only probes a bounded number of positions.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.functions.keys import is_bad_key, is_near_bad_key
from keyroute.functions.wire import utf8_text
from keyroute.operators import activity, backfill, compaction, decode, gaps, lines, masking, migration, positions, reads, reports, routing
from keyroute.session import new_run_dir
from keyroute.sources.lines import read_numbered_lines, write_text_lines
from keyroute.sources.tables import read_table, table_path
from keyroute.sources.topics import distinct_records, read_topic_table, with_positions
from keyroute.streaming.routing import RoutingSettings, broker_records, read_routed_output, routed_rows

LEGACY_GROUP = "txn-router"
REPLAY_FROM = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
CAPPED_READ_ROWS = 100
MIGRATED_PARTITIONS = 24


def input_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed input topic, ``txn_records``, as it is: copies included."""
    return read_topic_table(spark, table_path(tables_dir, "txn_records"))


def output_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed charge and failure topics, ``sink_records``, as they are."""
    return read_topic_table(spark, table_path(tables_dir, "sink_records"))


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.distinct_transactions(input_records(spark, tables_dir))


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.route_transactions(_txns(spark, tables_dir))


def routed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct input record routed: charge, failed or quarantine, with its output frame."""
    return routed_rows(input_records(spark, tables_dir), RoutingSettings("route-batch"))


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input records decoded into transactions, with the reason when a value can't be read."""
    return decode.decode_transactions(input_records(spark, tables_dir))


def decode_sink_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge and failure topic records decoded against each topic's schema."""
    return decode.decode_sink_records(output_topic_records(spark, tables_dir))


def flag_bad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input record with ``is_bad``: its key is exactly ``bad``."""
    return routing.flag_bad_keys(_txns(spark, tables_dir)).select("src_partition", "src_offset", "key", "is_bad")


def branch_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable transactions with the branch they take and the branch's error text."""
    readable = _txns(spark, tables_dir).where(F.col("decode_error").isNull())
    return routing.branch_first_match(readable).select(
        "src_partition", "src_offset", "key", "txn_id", "route", "error"
    )


def to_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges: decodable transactions whose key is not exactly ``bad``."""
    return routing.to_charges(_routed(spark, tables_dir)).select("src_partition", "src_offset", "key", "txn_id")


def to_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures: decodable transactions whose key is exactly ``bad``, with the error text.

    The key test needs only the key bytes and copies share them, so it runs
    at the scan, before any shuffle; only failing records are deduplicated
    and decoded.
    """
    bad = input_records(spark, tables_dir).where(is_bad_key(F.col("key")))
    routed = routing.route_transactions(decode.distinct_transactions(bad))
    return routing.to_failures(routed).select("src_partition", "src_offset", "key", "txn_id", "error")


def route_transactions_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprocess the whole input table in one batch job, one output folder per route.

    The routed rows are written under a fresh output root, partitioned by
    route, and read back from that root.
    """
    output = new_run_dir(spark, "route_transactions_batch")
    routed = routed_rows(input_records(spark, tables_dir), RoutingSettings("route-batch"))
    routed.write.mode("errorifexists").partitionBy("route").parquet(output)
    return read_routed_output(spark, output)


def route_to_broker_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the routing service sends to the broker for the input table.

    Charges and failures framed for their topics; quarantined records kept
    unchanged for a quarantine topic, their decode error in a header.
    """
    routed = routing.route_transactions(_txns(spark, tables_dir))
    return broker_records(routed, RoutingSettings("txn-router"), "transaction-quarantine")


def publish_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish backfill requests onto an input topic folder; returns what the folder holds.

    Requests without a transaction id go to a rejects folder beside it.
    """
    run = new_run_dir(spark, "publish_backfill")
    requests = read_table(spark, tables_dir, "txn_backfill")
    backfill.backfill_rejects(requests).write.parquet(f"{run}/rejects")
    published = backfill.publish_requests(requests, f"{run}/topic")
    return published.select("batch_id", "row_no", F.col("key").alias("out_key"), F.col("value").alias("out_value"))


def backfill_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill requests refused for publication, with the reason."""
    return backfill.backfill_rejects(read_table(spark, tables_dir, "txn_backfill"))


def migrate_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the input topic to a cluster with 24 partitions and its own schema registry.

    Records whose schema the new registry lacks go to a rejects folder with the reason.
    """
    run = new_run_dir(spark, "migrate_topic")
    records = input_records(spark, tables_dir)
    ids = migration.matching_schema_ids(
        read_table(spark, tables_dir, "schema_versions"), read_table(spark, tables_dir, "region_schemas")
    )
    migration.rejected_records(records, ids).write.parquet(f"{run}/rejects")
    migration.migrate_records(records, ids, MIGRATED_PARTITIONS).write.parquet(f"{run}/topic")
    return spark.read.parquet(f"{run}/topic").select(
        "src_partition", "src_offset", F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"),
        "key", "value", "headers", F.col("timestamp").alias("ts"),
    )


def ingest_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed transactions parsed from text lines, with the reason a line doesn't parse."""
    return lines.ingest_keyed_lines(read_table(spark, tables_dir, "txn_lines"))


def ingest_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed transactions parsed from all text files in ``folder``, by file and line number, with the reason a line doesn't parse."""
    parsed = lines.parse_lines(read_numbered_lines(spark, folder))
    return parsed.select("file_name", "line_no", "key", "txn_id", "parse_error")


def ingest_lines_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparsable lines per file and reason."""
    return lines.ingest_lines_error_summary(read_table(spark, tables_dir, "txn_lines"))


def _written_lines(dumped: DataFrame, job: str, position: list[str]) -> DataFrame:
    """Lines with their positions, stored once; text files, one subfolder per value of the first position column, are made from them.

    Range partitioning keeps each subfolder's lines in a few neighbouring
    tasks, so few files are written, each in the order of ``position``.
    """
    spark, run = dumped.sparkSession, new_run_dir(dumped.sparkSession, job)
    dumped.write.parquet(f"{run}/lines")
    rows = spark.read.schema(dumped.schema).parquet(f"{run}/lines")
    write_text_lines(rows.repartitionByRange(*position).sortWithinPartitions(*position), f"{run}/text", by=position[0])
    return rows


def export_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input topic as ``key:{"txn_id":...}`` lines, also written as text files.

    The files go to a fresh folder, one subfolder per input partition, lines
    in offset order. The returned rows keep each line's position.
    """
    dumped = lines.transaction_lines(_txns(spark, tables_dir))
    return _written_lines(dumped, "export_keyed_lines", ["src_partition", "src_offset"])


def export_output_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charge and failure topics as ``key:json`` lines, also written as one text folder per topic."""
    dumped = lines.output_lines(decode.distinct_output_records(output_topic_records(spark, tables_dir)))
    return _written_lines(dumped, "export_output_lines", ["topic", "src_partition", "src_offset"])


def batch_read_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 distinct input records by partition and offset, decoded."""
    head = reads.first_records(input_records(spark, tables_dir), CAPPED_READ_ROWS)
    txns = decode.transactions(head)
    return (
        txns.orderBy("src_partition", "src_offset")
        .limit(CAPPED_READ_ROWS)
        .select("src_partition", "src_offset", "key", "txn_id", "decode_error")
    )


def compact_topic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input topic as compaction leaves it."""
    return compaction.compact_topic_snapshot(input_records(spark, tables_dir))


def compact_output_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charge and failure topics as compaction leaves them."""
    return compaction.compact_output_topics(output_topic_records(spark, tables_dir))


def deleted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose last input record is a tombstone."""
    return compaction.deleted_keys(input_records(spark, tables_dir))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once on the input and output topics."""
    position = ("topic", "partition", "offset")
    return reports.repeated_deliveries(
        distinct_records(input_records(spark, tables_dir), position),
        distinct_records(output_topic_records(spark, tables_dir), position),
    )


def double_charge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids that would be charged more than once."""
    return reports.double_charge_candidates(routing.to_charges(_routed(spark, tables_dir)))


def reconcile_legacy_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(route, key, txn_id) groups where the previous deployment's outputs differ from routing the input."""
    expected = _routed(spark, tables_dir).where(F.col("route").isin(routing.CHARGE, routing.FAILED))
    found = decode.decode_sink_records(output_topic_records(spark, tables_dir)).where(
        F.col("decode_error").isNull()
    )
    found = found.withColumn(
        "route", F.when(F.col("topic") == decode.CHARGE_TOPIC, F.lit(routing.CHARGE)).otherwise(F.lit(routing.FAILED))
    )
    return reports.reconcile_outputs(expected, found)


def near_bad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that look like ``bad`` but pass the exact rule.

    The key test runs before the shuffle, so only records with such keys
    are deduplicated and decoded.
    """
    near = input_records(spark, tables_dir).where(is_near_bad_key(utf8_text(F.col("key"))))
    return reports.near_bad_keys(decode.distinct_transactions(near))


def hot_keys_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with most input records, and their share."""
    return reports.hot_keys_top_k(_txns(spark, tables_dir), 10)


def key_cardinality_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per input partition."""
    return reports.key_cardinality_estimate(input_records(spark, tables_dir))


def out_of_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input records created before a record that precedes them in their partition."""
    return positions.out_of_order_records(input_records(spark, tables_dir))


def decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable input records per partition and reason."""
    return reports.decode_error_summary(_txns(spark, tables_dir))


def schema_id_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and frame schema id, with the registered subject."""
    both = input_records(spark, tables_dir).unionByName(output_topic_records(spark, tables_dir))
    return reports.schema_id_usage(both, read_table(spark, tables_dir, "schema_versions"))


def routing_counts_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges, failures and quarantined records per input partition."""
    return reports.routing_counts_by_partition(_routed(spark, tables_dir))


def hourly_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed records per hour of create time and route."""
    return reports.hourly_route_counts(_routed(spark, tables_dir))


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind on each input partition."""
    return positions.consumer_lag(
        read_table(spark, tables_dir, "group_offsets"), input_records(spark, tables_dir), decode.INPUT_TOPIC
    )


def offset_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a consumer group's position backward."""
    return positions.offset_resets(read_table(spark, tables_dir, "group_offsets"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges missing from the stored input and output topics."""
    position = ["topic", "partition", "offset"]
    stored = input_records(spark, tables_dir).select(*position)
    return gaps.offset_gaps(stored.unionByName(output_topic_records(spark, tables_dir).select(*position)))


def retry_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts in which one transaction id was sent again within ten minutes."""
    return activity.retry_bursts(input_records(spark, tables_dir))


def hourly_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heaviest input keys of each day, from stored hourly summaries."""
    folder = new_run_dir(spark, "hourly_hot_keys")
    activity.hourly_key_summaries(input_records(spark, tables_dir)).write.parquet(folder)
    return activity.heaviest_keys_by_day(spark.read.parquet(folder))


def masked_topic_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the input topic for a test cluster, with keys and transaction ids masked by a new secret that isn't kept."""
    folder = new_run_dir(spark, "masked_topic_copy")
    masking.mask_records(input_records(spark, tables_dir), secrets.token_bytes(32)).write.parquet(folder)
    return with_positions(read_topic_table(spark, folder)).select("src_partition", "src_offset", "key", "value", "ts")
