"""Jobs that stop, start again and run in parts, on small topics made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import signal
import threading

import pytest

from keyroute.operators.backfill import publish_requests
from keyroute.plans.streams import run_routing
from keyroute.sources.topics import TOPIC_RECORD_SCHEMA, stream_topic_files
from keyroute.streaming import service
from keyroute.streaming.routing import (
    JobPaths,
    RoutingSettings,
    broker_stream,
    read_all_outputs,
    replay_quarantine,
    run_until_caught_up,
)
from keyroute.streaming.tables import landing_rows, start_landing
from tests import brute

T0 = dt.datetime(2026, 1, 1)


def topic(spark, rows):
    """Topic records from (partition, offset, key, value)."""
    rows = [(k, v, "transaction-topic", p, o, T0, 0, None) for p, o, k, v in rows]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def txn(offset, key=b"k"):
    return (0, offset, key, brute.frame(101, f"t{offset}"))


def positions(rows):
    return sorted((r["src_partition"], r["src_offset"], r["route"]) for r in rows.collect())


def test_restarts_neither_lose_nor_repeat_records(spark, tmp_path):
    landed, paths = str(tmp_path / "landed"), JobPaths.for_application(str(tmp_path), "app")
    want = []
    for part, offsets in enumerate([[1, 2], [2, 3], [1, 4]]):  # copies land far apart
        topic(spark, [txn(o) for o in offsets]).write.parquet(f"{landed}/part-{part}")
        want = sorted({*want, *offsets})
        got = run_routing(spark, landed, paths, RoutingSettings("app"), file_glob=None, recursive=True)
        assert positions(got) == [(0, o, "charge") for o in want]
        source = stream_topic_files(spark, landed, recursive=True)
        run_until_caught_up(start_landing(landing_rows(source), str(tmp_path / "table"), str(tmp_path / "table-checkpoint")))
        assert sorted(r["src_offset"] for r in spark.read.parquet(str(tmp_path / "table")).collect()) == want


def test_strict_routing_of_clean_input(spark, tmp_path):
    topic(spark, [txn(1), txn(2, b"bad"), txn(3, None)]).write.parquet(str(tmp_path / "landed"))
    paths = JobPaths.for_application(str(tmp_path), "app")
    got = run_routing(spark, str(tmp_path / "landed"), paths, RoutingSettings("app"), strict=True, file_glob=None)
    assert positions(got) == [(0, 1, "charge"), (0, 2, "failed"), (0, 3, "charge")]


def test_quarantine_is_replayed_once(spark, tmp_path):
    later = (0, 2, b"bad", brute.frame(102, "t2"))
    records = topic(spark, [txn(1), later, later, (0, 3, b"k", None)])
    records.write.parquet(str(tmp_path / "landed"))
    paths = JobPaths.for_application(str(tmp_path), "app")
    run_routing(spark, str(tmp_path / "landed"), paths, RoutingSettings("app"), file_glob=None)
    fixed = RoutingSettings("app", input_schemas={101: [("txn_id", "string")], 102: [("txn_id", "string")]})
    for _ in range(2):
        assert positions(replay_quarantine(records, paths, fixed)) == [(0, 2, "failed")]
        assert positions(read_all_outputs(spark, paths)) == [(0, 1, "charge"), (0, 2, "failed"), (0, 3, "quarantine")]


def test_backfill_published_in_parts(spark, tmp_path):
    folder, landed = str(tmp_path / "topic"), topic(spark, [(5, 40, b"k", None), (1, 7, b"twice", None), (2, 9, b"twice", None)])
    keys = {1: "k", 2: None, 3: "k", 4: "twice", 5: "new"}
    for part in ([1, 2], [3, 4], [2, 3, 3, 5]):
        requests = spark.createDataFrame([(7, n, keys[n], f"t{n}", T0) for n in part], "batch_id LONG, row_no INT, key STRING, txn_id STRING, requested_at TIMESTAMP")
        held = publish_requests(requests, folder, landed)
    rows = {r["row_no"]: r for r in held.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5] and held.count() == 5
    assert [(rows[n]["partition"], rows[n]["offset"]) for n in (1, 3)] == [(5, 41), (5, 42)]
    assert len({(r["partition"], r["offset"]) for r in rows.values()}) == 5
    got = run_routing(spark, folder, JobPaths.for_application(str(tmp_path), "app"), RoutingSettings("app"), file_glob="*.parquet")
    assert {r["txn_id"] for r in got.collect()} == {f"t{n}" for n in keys}


def test_optional_and_long_fields(spark):
    from keyroute.operators.decode import transactions

    layout = [("amount", "long"), ("memo", ["null", "string"]), ("txn_id", "string"), ("channel", "string")]
    kinds = [(name, kind if isinstance(kind, str) else "optional") for name, kind in layout]
    head, tail = b"\0\0\0\0\x09", b"\x04t1\x02c"
    # Bodies made up for the test, most of them deliberately broken.
    bodies = [b"\x01\0" + tail, b"\x80" * 9 + b"\x01\x02\x04hi" + tail, b"\x80" * 10 + tail, b"\x80\x80", b"\x01\x04" + tail]
    bodies += [b"\x01\x02\x03" + tail, b"\x01\0\x04t1", b"\x01\0\x04t1\x04c", b"\x01", b"", b"\x01\x01" + tail, b"\x01\0\0\0more"]
    records = topic(spark, [(0, n, None, head + body) for n, body in enumerate(bodies)])
    for r in transactions(records, {9: kinds}).collect():
        want = brute.decode_registered(head + bodies[r["src_offset"]], {9: layout})
        assert (r["txn_id"], r["decode_error"]) == want, bodies[r["src_offset"]]


def test_service_starts_at_a_groups_commits(spark, tmp_path):
    topic(spark, [txn(o) for o in range(5)]).write.parquet(str(tmp_path / "landed"))
    commits = "1L as commit_id, 'g' as group_id, 'transaction-topic' as topic, 0 as partition, {} as committed_offset, now() as committed_at"
    for offset in (3, 0):  # a commit made after the first start moves nothing
        folder = str(tmp_path / f"commits-{offset}")
        spark.sql("select " + commits.format(f"{offset}L")).write.parquet(folder)
        args = ["--application-id", "svc", "--input", str(tmp_path / "landed"), "--output-root", str(tmp_path), "--available-now"]
        assert service.main([*args, "--from-group", "g", "--group-offsets", folder, "--charge-schema-id", "900"]) == 0
        got = spark.read.parquet(JobPaths.for_application(str(tmp_path), "svc").output)
        assert sorted((r["src_offset"], bytes(r["out_value"][:5])) for r in got.collect()) == [(o, b"\0\0\0\x03\x84") for o in (3, 4)]


def test_service_stops_on_a_termination_signal(spark, tmp_path):
    topic(spark, [txn(1)]).write.parquet(str(tmp_path / "landed"))
    timer = threading.Timer(8, os.kill, (os.getpid(), signal.SIGTERM))
    timer.start()
    assert service.main(["--application-id", "svc", "--input", str(tmp_path / "landed"), "--output-root", str(tmp_path)]) == 0
    timer.join()
    assert spark.read.parquet(JobPaths.for_application(str(tmp_path), "svc").output).count() == 1


def test_broker_options(spark, tmp_path):
    with pytest.raises(SystemExit):
        service.parse_settings(["--application-id", "a", "--bootstrap-servers", "b:1", "--from-time", "2026-01-01"])
    records = topic(spark, [txn(1), (0, 2, b"k", None)])
    settings = RoutingSettings("app")
    assert {r["topic"] for r in broker_stream(records, settings, "held").collect()} == {"charge-topic", "held"}
    with pytest.raises(Exception, match="undecodable record"):
        broker_stream(records, settings, "held", strict=True).collect()
