"""The routing service as a long-running job, started from its settings.

    spark-submit keyroute/streaming/service.py --application-id txn-router \\
        --input s3a://bucket/landing/txn --output-root s3a://bucket/keyroute

    spark-submit ... keyroute/streaming/service.py --application-id txn-router \\
        --bootstrap-servers broker1:9092,broker2:9092

With ``--input`` the service streams a landed topic folder into the file sink
(one folder per route under ``<output-root>/<application-id>``). With
``--bootstrap-servers`` it reads the input topic from the brokers and writes
the charge and failure topics. Either way the checkpoint belongs to the
application id: restarting with the same id resumes, a new id replays from
the earliest record, or from where ``--from-group`` or ``--from-time`` says. A
termination signal stops the job; a restart repeats the batch it was in.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import signal
import sys
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyroute.operators.decode import CHARGE_SCHEMA_ID, FAILURE_SCHEMA_ID, INPUT_SCHEMA_ID
from keyroute.operators.positions import collect_start_offsets, group_start_offsets, timestamp_start_offsets
from keyroute.session import build_session, shared_root, sizing_conf
from keyroute.sources.tables import read_written
from keyroute.sources.topics import read_topic_table, stream_topic_files
from keyroute.streaming.routing import (
    JobPaths,
    RoutingSettings,
    routed_rows,
    start_broker_routing,
    start_file_sink,
)


def _instant(text: str) -> dt.datetime:
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def parse_settings(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="keyroute-service", description=__doc__.splitlines()[0])
    parser.add_argument("--application-id", required=True)
    parser.add_argument("--input-topic", default=RoutingSettings.input_topic)
    parser.add_argument("--charge-topic", default=RoutingSettings.charge_topic)
    parser.add_argument("--failure-topic", default=RoutingSettings.failure_topic)
    parser.add_argument(
        "--quarantine-topic",
        default="transaction-quarantine",
        help="broker topic for undecodable records, sent unchanged with their decode error in a header",
    )
    parser.add_argument("--input-schema-id", type=int, default=INPUT_SCHEMA_ID)
    parser.add_argument("--charge-schema-id", type=int, default=CHARGE_SCHEMA_ID)
    parser.add_argument("--failure-schema-id", type=int, default=FAILURE_SCHEMA_ID)
    parser.add_argument("--registry", help="schema registry table; decides all schema ids by the topics' subjects")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="landed topic folder to stream")
    source.add_argument("--bootstrap-servers", help="brokers to read and write topics on")
    parser.add_argument("--output-root", help="file sink root; defaults to the session's checkpoint folder")
    start = parser.add_mutually_exclusive_group()
    start.add_argument("--from-group", help="start at this consumer group's last commits in --group-offsets")
    start.add_argument("--from-time", type=_instant, help="start at the first record from this time on (ISO 8601, UTC by default)")
    parser.add_argument("--group-offsets", help="table of committed offsets")
    parser.add_argument("--strict", action="store_true", help="stop on a null or undecodable value")
    parser.add_argument("--interval", default="1 second", help="micro-batch trigger interval")
    parser.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    parser.add_argument(
        "--state-partitions",
        type=int,
        default=None,
        help="shuffle partitions, fixed for the checkpoint's state at its first start (default: twice the cores)",
    )
    parser.add_argument(
        "--input-bytes",
        type=int,
        default=None,
        help="expected bytes per micro-batch, to size shuffle partitions at about 256 MB each",
    )
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.from_group and not args.group_offsets:
        parser.error("--from-group needs --group-offsets")
    if args.from_time and not args.input:
        parser.error("--from-time needs a landed topic folder (--input)")
    return args


def routing_settings(spark: SparkSession, args: argparse.Namespace) -> RoutingSettings:
    """The deployment's settings; a registry table decides all schema ids if it is given."""
    settings = RoutingSettings(
        application_id=args.application_id,
        input_topic=args.input_topic,
        charge_topic=args.charge_topic,
        failure_topic=args.failure_topic,
        input_schemas=args.input_schema_id,
        charge_schema_id=args.charge_schema_id,
        failure_schema_id=args.failure_schema_id,
    )
    return settings.with_registry(spark.read.parquet(args.registry)) if args.registry else settings


def start_positions(spark: SparkSession, args: argparse.Namespace, folder: str) -> tuple[dict[int, int] | None, str]:
    """Where the application starts in each partition, and what holds for other partitions.

    Positions are worked out at the first start and kept in ``folder``, beside
    the checkpoint, so that a restart skips the same records.
    """
    if args.from_group:
        found = group_start_offsets(spark.read.parquet(args.group_offsets), args.from_group, args.input_topic)
    elif args.from_time:
        found = timestamp_start_offsets(read_topic_table(spark, args.input), args.from_time)
    else:
        return None, "all"
    starts = collect_start_offsets(read_written(spark, folder, "src_partition INT, start_offset BIGINT"))
    if not starts:
        found.coalesce(1).write.mode("append").parquet(folder)
        starts = collect_start_offsets(spark.read.parquet(folder))
    return starts, "none" if args.from_time else "all"


def await_stop(query: StreamingQuery) -> None:
    """Wait until the query ends or the process is told to terminate; re-raise the query's failure."""
    told = Event()
    before = signal.signal(signal.SIGTERM, lambda *_: told.set())
    try:
        while not query.awaitTermination(1):
            if told.is_set():
                query.stop()
    finally:
        signal.signal(signal.SIGTERM, before)
    if query.exception() is not None:
        raise query.exception()


def main(argv: list[str] | None = None) -> int:
    args = parse_settings(argv)
    conf = sizing_conf(args.input_bytes) if args.input_bytes else {}
    if args.state_partitions:
        conf["keyroute.state.partitions"] = str(args.state_partitions)
    spark = build_session(f"keyroute-{args.application_id}", args.master, conf)
    settings = routing_settings(spark, args)
    root = args.output_root or os.path.join(shared_root(spark), "keyroute", "service")
    paths = JobPaths.for_application(root, settings.application_id)
    starts, unlisted = start_positions(spark, args, f"{paths.checkpoint}-starts")
    trigger = "availableNow" if args.available_now else "processingTime"
    if args.bootstrap_servers:
        query = start_broker_routing(
            spark, args.bootstrap_servers, settings, paths.checkpoint, quarantine_topic=args.quarantine_topic,
            starts=starts, strict=args.strict, trigger=trigger, interval=args.interval,
        )
    else:
        source = stream_topic_files(spark, args.input, max_files_per_trigger=settings.max_files_per_trigger)
        rows = routed_rows(source, settings, strict=args.strict, starts=starts, unlisted=unlisted)
        query = start_file_sink(rows, paths, trigger=trigger, interval=args.interval, query_name=settings.application_id)
    await_stop(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())
