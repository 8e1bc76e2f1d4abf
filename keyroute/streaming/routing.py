"""The routing service as checkpointed Structured Streaming queries.

One streaming query reads the input topic once and writes every output: the
routed rows go to one file sink partitioned by ``route``, so charges
(``route=charge``), failures (``route=failed``) and quarantined records
(``route=quarantine``) land in separate folders under one output root, all
committed together per micro-batch. The checkpoint holds the read position and
the sink's commit log, so a restart on the same checkpoint handles only
records not yet committed, and a new application id (new checkpoint, new
output) replays the topic from its earliest record.

Read the outputs back from the root (:func:`read_routed_output`): the sink's
commit log there hides files of uncommitted batches, which reading one
``route=...`` folder directly would not.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyroute.operators.decode import (
    CHARGE_SCHEMA_ID,
    CHARGE_TOPIC,
    FAILURE_SCHEMA_ID,
    FAILURE_TOPIC,
    INPUT_SCHEMA_ID,
    INPUT_TOPIC,
    InputSchemas,
    distinct_transactions,
    transactions,
)
from keyroute.operators.positions import after_start_offsets, kafka_starting_offsets
from keyroute.operators.routing import (
    CHARGE,
    FAILED,
    QUARANTINE,
    ROUTED_COLUMNS,
    ROUTED_SCHEMA,
    branch_first_match,
    output_value,
    require_decodable,
    route_transactions,
)
from keyroute.session import scoped_conf, stream_conf
from keyroute.sources.registry import latest_schema_id, subject_layouts
from keyroute.sources.tables import read_written
from keyroute.sources.topics import drop_stream_copies, stream_kafka_topic


@dataclass(frozen=True)
class RoutingSettings:
    """What a routing deployment is configured with."""

    application_id: str
    input_topic: str = INPUT_TOPIC
    charge_topic: str = CHARGE_TOPIC
    failure_topic: str = FAILURE_TOPIC
    # The schema id of input frames, or the field layout of every accepted id.
    input_schemas: InputSchemas = INPUT_SCHEMA_ID
    charge_schema_id: int = CHARGE_SCHEMA_ID
    failure_schema_id: int = FAILURE_SCHEMA_ID
    # Most files one micro-batch takes from a landed folder, so a backlog is
    # worked off in bounded batches.
    max_files_per_trigger: int = 1000

    def with_registry(self, registry: DataFrame, versions: list[int] | None = None) -> "RoutingSettings":
        """These settings with all schema ids taken from a registry table, by the topics' ``-value`` subjects.

        Input frames may use any registered version, or only some ``versions``;
        outputs use the latest.
        """
        return replace(
            self,
            input_schemas=subject_layouts(registry, f"{self.input_topic}-value", versions),
            charge_schema_id=latest_schema_id(registry, f"{self.charge_topic}-value"),
            failure_schema_id=latest_schema_id(registry, f"{self.failure_topic}-value"),
        )


@dataclass(frozen=True)
class JobPaths:
    """Checkpoint and output folders of one application id."""

    checkpoint: str
    output: str

    @property
    def replayed(self) -> str:
        """Charges and failures that came out of quarantine later."""
        return f"{self.output}-replayed"

    @classmethod
    def for_application(cls, root: str, application_id: str) -> "JobPaths":
        base = os.path.join(root, application_id)
        return cls(os.path.join(base, "checkpoint"), os.path.join(base, "output"))


def routed_rows(
    records: DataFrame,
    settings: RoutingSettings | None = None,
    strict: bool = False,
    dedupe: bool = True,
    starts: dict[int, int] | None = None,
    unlisted: str = "all",
) -> DataFrame:
    """Routed rows of an input-topic stream (or table), in the routed column layout.

    ``dedupe`` drops landed copies of a record by (partition, offset), however
    far apart they land. A broker source delivers each offset
    once and can turn it off. ``strict`` is the service as first built: any
    null or undecodable value fails the query instead of being quarantined.
    ``starts``, a {partition: offset} map, skips records before each
    partition's start; partitions without a start are read from their
    earliest record, or skipped when ``unlisted`` is ``none``.
    """
    settings = settings or RoutingSettings("keyroute")
    if starts is not None:
        records = after_start_offsets(records, starts, unlisted=unlisted)
    if not dedupe:
        txns = transactions(records, settings.input_schemas)
    elif records.isStreaming:
        txns = transactions(drop_stream_copies(records), settings.input_schemas)
    else:
        txns = distinct_transactions(records, settings.input_schemas)
    return _route(txns, settings, strict).select(*ROUTED_COLUMNS)


def _route(txns: DataFrame, settings: RoutingSettings, strict: bool) -> DataFrame:
    """Decoded transactions with their route, error and output frame; a strict job fails on undecodable ones."""
    out_value = output_value(settings.charge_schema_id, settings.failure_schema_id)
    if strict:
        return branch_first_match(require_decodable(txns)).withColumn("out_value", out_value)
    return route_transactions(txns, out_value=out_value)


def start_file_sink(
    rows: DataFrame,
    paths: JobPaths,
    trigger: str = "availableNow",
    interval: str = "1 second",
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a routed stream to Parquet under ``paths.output``, one folder per route.

    ``trigger`` is ``availableNow`` (process what is there, then stop) or
    ``processingTime`` (run continuously every ``interval``).
    """
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("route")
        .option("checkpointLocation", paths.checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    with scoped_conf(rows.sparkSession, stream_conf(rows.sparkSession)):
        return _triggered(writer, trigger, interval).start(paths.output)


def _triggered(writer: DataStreamWriter, trigger: str, interval: str) -> DataStreamWriter:
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "processingTime":
        return writer.trigger(processingTime=interval)
    raise ValueError(f"unknown trigger {trigger!r}")


def read_routed_output(spark: SparkSession, output: str) -> DataFrame:
    """Committed routed rows of an output root, every route together."""
    return spark.read.parquet(output).select(*ROUTED_COLUMNS)


def replay_quarantine(records: DataFrame, paths: JobPaths, settings: RoutingSettings) -> DataFrame:
    """Route an application's quarantined records anew and append those that now decode; returns all such rows.

    ``records`` is the landed topic. Records that still don't decode stay in
    quarantine, and records appended before are left out, so that a second
    replay, or one after a stop, appends nothing twice.
    """
    spark, position = records.sparkSession, ["partition", "offset"]
    quarantined = read_routed_output(spark, paths.output).where(F.col("route") == QUARANTINE)
    replayed = read_written(spark, paths.replayed, ROUTED_SCHEMA)
    due = quarantined.select("src_partition", "src_offset").join(replayed, ["src_partition", "src_offset"], "left_anti")
    rows = routed_rows(records.join(due.toDF(*position), position, "left_semi"), settings)
    rows.where(F.col("route") != QUARANTINE).write.mode("append").partitionBy("route").parquet(paths.replayed)
    return read_written(spark, paths.replayed, ROUTED_SCHEMA)


def read_all_outputs(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Every record's present route: what the stream committed, with replayed records out of quarantine."""
    routed = read_routed_output(spark, paths.output)
    replayed = read_written(spark, paths.replayed, ROUTED_SCHEMA)
    return routed.join(replayed, ["src_partition", "src_offset"], "left_anti").select(*ROUTED_COLUMNS).unionByName(replayed)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, however long it takes; re-raise the query's failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def broker_records(routed: DataFrame, settings: RoutingSettings, quarantine_topic: str) -> DataFrame:
    """Routed rows shaped for a broker sink: ``topic``, ``key``, ``value``, ``headers``.

    Charges and failures go to their topics with their frames. Quarantined
    records go, unchanged, to ``quarantine_topic`` with their decode error in a
    header.
    """
    route = F.col("route")
    topic = (
        F.when(route == CHARGE, F.lit(settings.charge_topic))
        .when(route == FAILED, F.lit(settings.failure_topic))
        .when(route == QUARANTINE, F.lit(quarantine_topic))
    )
    error_header = F.array(F.struct(F.lit("decode_error").alias("key"), F.col("error").cast("binary").alias("value")))
    value = F.when(route == QUARANTINE, F.col("value")).otherwise(F.col("out_value"))
    headers = F.when(route == QUARANTINE, error_header)
    return routed.select(
        topic.alias("topic"), F.col("key_bytes").alias("key"), value.alias("value"), headers.alias("headers")
    )


def broker_stream(records: DataFrame, settings: RoutingSettings, quarantine_topic: str, strict: bool = False) -> DataFrame:
    """Routed broker records of an input stream: no dedupe, since a broker delivers each offset once.

    A ``strict`` stream fails on the first null or undecodable value.
    """
    txns = transactions(records, settings.input_schemas)
    return broker_records(_route(txns, settings, strict), settings, quarantine_topic)


def start_broker_routing(
    spark: SparkSession,
    bootstrap_servers: str,
    settings: RoutingSettings,
    checkpoint: str,
    quarantine_topic: str = "transaction-quarantine",
    producer_options: dict[str, str] | None = None,
    starts: dict[int, int] | None = None,
    strict: bool = False,
    trigger: str = "processingTime",
    interval: str = "1 second",
) -> StreamingQuery:
    """Route the live input topic to the charge and failure topics.

    Delivery is at least once: a batch retried after a failure may write its
    records again. A new checkpoint starts at ``starts`` ({partition: offset},
    e.g. a consumer group's commits) or else at the earliest record.
    ``strict``, ``trigger`` and ``interval`` as for the file sink. Needs the
    Spark Kafka connector.
    """
    offsets = kafka_starting_offsets(settings.input_topic, starts) if starts else "earliest"
    source = stream_kafka_topic(spark, bootstrap_servers, settings.input_topic, offsets)
    writer = (
        broker_stream(source, settings, quarantine_topic, strict)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .queryName(settings.application_id)
    )
    for name, value in (producer_options or {}).items():
        writer = writer.option(f"kafka.{name}", value)
    return _triggered(writer, trigger, interval).start()
