"""Streaming jobs run to completion over a folder of landed tables.

Each function starts a checkpointed Structured Streaming query over the
``txn_records`` (or ``txn_lines``) table of ``tables_dir`` with an
``availableNow`` trigger, waits for it to catch up, and returns a batch read
of what it committed. Checkpoints and outputs go to a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.operators import backfill
from keyroute.operators.positions import collect_start_offsets, group_start_offsets, timestamp_start_offsets
from keyroute.operators.decode import INPUT_TOPIC
from keyroute.plans.batch import LEGACY_GROUP, REPLAY_FROM, input_records
from keyroute.session import new_run_dir
from keyroute.sources.tables import read_table, stream_path
from keyroute.sources.topics import stream_topic_files
from keyroute.streaming import answers
from keyroute.streaming import lines as line_streams
from keyroute.streaming.routing import (
    JobPaths,
    RoutingSettings,
    read_routed_output,
    routed_rows,
    run_until_caught_up,
    start_file_sink,
)
from keyroute.streaming.tables import (
    LANDING_COLUMNS,
    landing_rows,
    read_charge_ledger,
    read_key_snapshot,
    start_charge_ledger,
    start_key_snapshot,
    start_landing,
    typed_rows,
)


def run_routing(
    spark: SparkSession,
    source_dir: str,
    paths: JobPaths,
    settings: RoutingSettings,
    strict: bool = False,
    starts: dict[int, int] | None = None,
    unlisted: str = "all",
    file_glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Route everything now in ``source_dir`` under one application's checkpoint; return its output."""
    source = stream_topic_files(spark, source_dir, file_glob, settings.max_files_per_trigger, recursive=recursive)
    rows = routed_rows(source, settings, strict=strict, starts=starts, unlisted=unlisted)
    run_until_caught_up(start_file_sink(rows, paths))
    return read_routed_output(spark, paths.output)


def route_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the input topic, route and quarantine, and write every output from one read."""
    settings = RoutingSettings("txn-router")
    paths = JobPaths.for_application(new_run_dir(spark, "route_transactions_stream"), settings.application_id)
    return run_routing(spark, stream_path(tables_dir, "txn_records"), paths, settings)


def route_transactions_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service as first built: stops with an error on a null or undecodable value."""
    settings = RoutingSettings("txn-router-strict")
    paths = JobPaths.for_application(new_run_dir(spark, "route_transactions_strict"), settings.application_id)
    return run_routing(spark, stream_path(tables_dir, "txn_records"), paths, settings, strict=True)


def replay_routing_new_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay everything under a new application id.

    The new application gets its own checkpoint and output, so it starts from
    the earliest record and leaves other applications' outputs alone.
    """
    replay = RoutingSettings("txn-router-replay")
    paths = JobPaths.for_application(new_run_dir(spark, "replay_routing_new_application"), replay.application_id)
    return run_routing(spark, stream_path(tables_dir, "txn_records"), paths, replay)


def route_from_group_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take over from the legacy consumer group at its last committed positions.

    The positions are read once, when the job starts, so commits the old
    group makes afterwards don't move them.
    """
    commits = read_table(spark, tables_dir, "group_offsets")
    starts = collect_start_offsets(group_start_offsets(commits, LEGACY_GROUP, INPUT_TOPIC))
    settings = RoutingSettings("txn-router-takeover")
    paths = JobPaths.for_application(new_run_dir(spark, "route_from_group_offsets"), settings.application_id)
    return run_routing(spark, stream_path(tables_dir, "txn_records"), paths, settings, starts=starts, unlisted="all")


def replay_from_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay routing from the first record at or after a point in time, per partition.

    The start offsets are found once, by one aggregation over the table.
    """
    starts = collect_start_offsets(timestamp_start_offsets(input_records(spark, tables_dir), REPLAY_FROM))
    settings = RoutingSettings("txn-router-from-time")
    paths = JobPaths.for_application(new_run_dir(spark, "replay_from_timestamp"), settings.application_id)
    return run_routing(spark, stream_path(tables_dir, "txn_records"), paths, settings, starts=starts, unlisted="none")


def route_keyed_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream dropped line files, parse and route them, quarantining lines that don't parse."""
    paths = JobPaths.for_application(new_run_dir(spark, "route_keyed_lines_stream"), "line-router")
    rows = line_streams.route_lines(line_streams.stream_line_table(spark, stream_path(tables_dir, "txn_lines")))
    run_until_caught_up(start_file_sink(rows, paths))
    return spark.read.parquet(paths.output).select(*line_streams.ROUTED_LINE_COLUMNS)


def stream_source_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the input topic as a raw table, read as a stream from its earliest record."""
    run = new_run_dir(spark, "stream_source_landing")
    rows = landing_rows(stream_topic_files(spark, stream_path(tables_dir, "txn_records")))
    run_until_caught_up(start_landing(rows, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table").select(*LANDING_COLUMNS)


def upsert_key_snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest transaction per key and partition, merged from the input stream."""
    run = new_run_dir(spark, "upsert_key_snapshot_stream")
    source = stream_topic_files(spark, stream_path(tables_dir, "txn_records"))
    run_until_caught_up(start_key_snapshot(source, f"{run}/changes", f"{run}/checkpoint"))
    return read_key_snapshot(spark, f"{run}/changes")


def charge_ledger_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the charge topic into a ledger: one row per charge, however often it was delivered."""
    run = new_run_dir(spark, "charge_ledger_stream")
    source = stream_topic_files(spark, stream_path(tables_dir, "sink_records"))
    run_until_caught_up(start_charge_ledger(source, f"{run}/charges", f"{run}/checkpoint"))
    return read_charge_ledger(spark, f"{run}/charges")


def route_registered_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route a region whose transactions mix schema versions, with all schema ids from its registry."""
    settings = RoutingSettings("txn-router-region").with_registry(read_table(spark, tables_dir, "region_schemas"))
    paths = JobPaths.for_application(new_run_dir(spark, "route_registered_schemas"), settings.application_id)
    return run_routing(spark, stream_path(tables_dir, "region_records"), paths, settings)


def route_published_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the requested backfill behind the input topic's last records, and route only those.

    Returns where each request landed and how it was routed.
    """
    run = new_run_dir(spark, "route_published_backfill")
    requests = read_table(spark, tables_dir, "txn_backfill")
    backfill.backfill_rejects(requests).write.parquet(f"{run}/rejects")
    published = backfill.publish_requests(requests, f"{run}/topic", input_records(spark, tables_dir))
    settings = RoutingSettings("txn-router-backfill")
    routed = run_routing(spark, f"{run}/topic", JobPaths.for_application(run, settings.application_id), settings, file_glob="*.parquet")
    requested = published.select("batch_id", "row_no", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))
    return requested.join(routed.drop("ts"), ["src_partition", "src_offset"]).select(
        "batch_id", "row_no", "src_partition", "src_offset", "key", "txn_id", "route", "error", "out_value"
    )


def unanswered_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that the routing service had not answered ten minutes after they were created."""
    run = new_run_dir(spark, "unanswered_transactions_stream")
    commits = spark.readStream.schema(answers.COMMIT_SCHEMA).parquet(stream_path(tables_dir, "group_offsets"))
    for query in answers.start_watch(stream_topic_files(spark, stream_path(tables_dir, "txn_records")), commits, LEGACY_GROUP, run):
        run_until_caught_up(query)
    return answers.append_unanswered(spark, run)


def typed_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land a region's transactions with every field that their schema versions ever had.

    Records that can't be decoded are landed in the same table, behind their reason, and left out here.
    """
    run = new_run_dir(spark, "typed_transactions_stream")
    registry = read_table(spark, tables_dir, "region_schemas")
    rows = typed_rows(stream_topic_files(spark, stream_path(tables_dir, "region_records")), registry, f"{INPUT_TOPIC}-value")
    run_until_caught_up(start_landing(rows, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table").where(F.col("decode_error").isNull()).drop("decode_error")
