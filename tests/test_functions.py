"""Unit checks on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyroute.functions.keys import is_near_bad_key
from keyroute.functions.wire import decode_frame, encode_frame, zigzag_varint
from keyroute.operators import compaction, positions, reads
from keyroute.operators.decode import transactions
from keyroute.operators.routing import route_transactions
from keyroute.sources.topics import TOPIC_RECORD_SCHEMA
from keyroute.streaming.routing import routed_rows
from tests import brute

T0 = dt.datetime(2026, 3, 1)


def records(spark, rows):
    """Topic records from (partition, offset, key bytes, value bytes) tuples."""
    full = [(k, v, "transaction-topic", p, o, T0 + dt.timedelta(seconds=o), 0, None) for p, o, k, v in rows]
    return spark.createDataFrame(full, TOPIC_RECORD_SCHEMA)


def test_fixed_frames(spark):
    df = spark.createDataFrame([("lulz", "That key was BAD"), ("", "x"), ("é€", "y")], "t string, e string")
    got = df.select(
        F.hex(encode_frame(1, F.col("t"))).alias("txn"),
        F.hex(encode_frame(2, F.col("t"))).alias("charge"),
        F.hex(encode_frame(3, F.col("t"), F.col("e"))).alias("failure"),
    ).collect()
    assert got[0]["txn"] == "0000000001086C756C7A"
    assert got[0]["charge"] == "0000000002086C756C7A"
    assert got[0]["failure"] == "0000000003086C756C7A2054686174206B65792077617320424144"
    assert got[1]["txn"] == "000000000100"
    assert got[2]["txn"] == "00000000010AC3A9E282AC"


def test_varint_boundaries(spark):
    df = spark.createDataFrame([(63,), (64,), (8191,), (8192,), (0,)], "n int")
    got = [r[0] for r in df.select(F.hex(zigzag_varint(F.col("n")))).collect()]
    assert got == ["7E", "8001", "FE7F", "808001", "00"]


# Frames corrupted on purpose, made up for the test.
@pytest.mark.parametrize(
    "hexvalue, error",
    [
        ("0100000001086C756C7A", "bad_magic"),
        ("0000000063086C756C7A", "unknown_schema"),
        ("000000", "short_header"),
        ("0000000001086C75", "truncated"),
        ("000000000101", "bad_length"),
        ("0000000001", "truncated"),
        ("0000000001FFFFFFFFFF", "bad_length"),
        ("0000000001FFFF", "truncated"),
        (None, "null_value"),
    ],
)
def test_decode_errors(spark, hexvalue, error):
    df = spark.createDataFrame([(hexvalue,)], "h string").select(F.unhex("h").alias("value"))
    row = decode_frame(df, "value", 1, ["txn_id"]).collect()[0]
    assert (row["txn_id"], row["decode_error"]) == (None, error)


def test_decode_ignores_trailing_bytes_and_repairs_utf8(spark):
    # A frame made up for the test: 0xFF is not valid UTF-8 and becomes U+FFFD.
    df = spark.createDataFrame([("000000000104FF61AABB",)], "h string").select(F.unhex("h").alias("value"))
    row = decode_frame(df, "value", 1, ["txn_id"]).collect()[0]
    assert (row["txn_id"], row["decode_error"]) == ("�a", None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(max_size=200), min_size=1, max_size=20))
def test_encode_then_decode_round_trips(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    framed = df.select("t", encode_frame(206, F.col("t"), F.concat(F.col("t"), F.lit("!"))).alias("value"))
    got = decode_frame(framed, "value", 206, ["a", "b"]).collect()
    assert [(r["a"], r["b"], r["decode_error"]) for r in got] == [(t, t + "!", None) for t in texts]
    assert [bytes(r["value"]) for r in got] == [brute.frame(206, t, t + "!") for t in texts]


def test_charge_and_failure_cases_and_key_edges(spark):
    # Keys and ids made up for the test.
    lulz = brute.frame(101, "lulz")
    rows = [
        (0, 0, b"good", lulz),
        (0, 1, b"bad", lulz),
        (0, 2, b"good", brute.frame(101, "bad")),
        (0, 3, b"BAD", brute.frame(101, "a")),
        (0, 4, b" bad", brute.frame(101, "a")),
        (0, 5, b"bad ", brute.frame(101, "a")),
        (0, 6, b"", brute.frame(101, "a")),
        (0, 7, None, brute.frame(101, "b")),
        (0, 8, b"good", brute.frame(101, "")),
        (0, 9, b"bad", brute.frame(101, "c")),
        (0, 10, b"bad", brute.frame(101, "c")),
        (0, 11, b"bad", None),
    ]
    routed = route_transactions(transactions(records(spark, rows))).orderBy("src_offset").collect()
    assert [(r["route"], r["txn_id"], r["error"]) for r in routed] == [
        ("charge", "lulz", None),
        ("failed", "lulz", "That key was BAD"),
        ("charge", "bad", None),
        ("charge", "a", None),
        ("charge", "a", None),
        ("charge", "a", None),
        ("charge", "a", None),
        ("charge", "b", None),
        ("charge", "", None),
        ("failed", "c", "That key was BAD"),
        ("failed", "c", "That key was BAD"),
        ("quarantine", None, "null_value"),
    ]
    assert routed[7]["key"] is None
    assert bytes(routed[0]["out_value"]) == brute.frame(205, "lulz")
    assert bytes(routed[1]["out_value"]) == brute.frame(206, "lulz", "That key was BAD")


def test_routing_plan_stays_narrow_and_in_the_jvm(spark):
    plan = routed_rows(records(spark, [(0, 0, b"k", brute.frame(101, "x"))]), dedupe=False)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_near_bad_keys(spark):
    keys = ["bad", " bad", "BAD", "Bad\t", "\u3000bAd\xa0", "b\u0430d", "bad\u0301", "ba d", None, "", "bad\x1c"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(is_near_bad_key(F.col("k"))).collect()]
    assert got == [False, True, True, True, True, False, False, False, False, False, False]


def test_latest_by_key_with_tombstones(spark):
    rows = [(0, 0, b"a", "1"), (0, 1, b"b", "2"), (0, 2, b"a", "3"), (0, 3, b"b", None),
            (0, 4, b"c", None), (0, 5, b"c", "4"), (0, 6, None, "5"), (0, 2, b"a", "3")]
    df = records(spark, [(p, o, k, None if t is None else brute.frame(101, t)) for p, o, k, t in rows])
    snap = compaction.compact_topic_snapshot(df).collect()
    assert sorted((bytes(r["key"]), r["txn_id"]) for r in snap) == [(b"a", "3"), (b"c", "4")]
    deleted = compaction.deleted_keys(df).collect()
    assert [(bytes(r["key"]), r["deleted_offset"], r["earlier_records"]) for r in deleted] == [(b"b", 3, 1)]


def test_blocked_windows_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for p in range(3):
        for o in rng.sample(range(200), 60):
            ts = T0 + dt.timedelta(seconds=rng.randint(0, 1000))
            rows.append((None, None, "t", p, o, ts, 0, None))
    rows += rows[:10]
    df = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    got = {(r[0], r[1]): (r[3], r[4]) for r in positions.out_of_order_records(df, block_size=7).collect()}
    want = {}
    by_part = {}
    for r in {(r[3], r[4]): r for r in rows}.values():
        by_part.setdefault(r[3], []).append((r[4], r[5]))
    for p, rs in by_part.items():
        best = None
        for o, ts in sorted(rs):
            if best is not None and ts < best:
                want[(p, o)] = (best, (best - ts).total_seconds())
            best = ts if best is None else max(best, ts)
    assert got == want
    commits = spark.createDataFrame(
        [(i, "g", "t", p, rng.randint(0, 220), T0, None) for i, p in enumerate([0, 1, 2, 5])],
        "commit_id long, group_id string, topic string, partition int, committed_offset long, "
        "committed_at timestamp, metadata string",
    )
    lag = {r["partition"]: r["lag_records"] for r in positions.consumer_lag(commits, df, "t", block_size=7).collect()}
    offs = {c["partition"]: c["committed_offset"] for c in commits.collect()}
    assert lag == {p: sum(1 for o, _ in by_part.get(p, []) if o >= offs[p]) for p in offs}


def test_capped_read_is_exact_with_many_copies(spark):
    base = [(0, o, b"k", brute.frame(101, str(o))) for o in range(30)]
    df = records(spark, base + base[:20] * 5)
    got = [(r["partition"], r["offset"]) for r in reads.first_records(df, 10).orderBy("offset").collect()]
    assert got == [(0, o) for o in range(10)]
    assert reads.first_records(df, 1000).count() == 30
    assert reads.first_records(df, 0).count() == 30


@pytest.mark.parametrize("n", [1, 2, 3, 40, 41, 42, 59, 60, 61])
def test_capped_read_across_offset_blocks(spark, n):
    offsets = [0, 1, 32767, 32768, 32769, 65536, 65537, *range(100_000, 100_013)]
    rows = [(p, o, b"k", brute.frame(101, str(o))) for p in (7, 1, 3) for o in offsets]
    df = records(spark, rows + rows[::3] * 2)
    got = [(r["partition"], r["offset"]) for r in reads.first_records(df, n).orderBy("partition", "offset").collect()]
    assert got == sorted((p, o) for p, o, *_ in rows)[:n]


def test_stream_drops_copies_however_far_apart(spark, tmp_path):
    from keyroute.sources.topics import drop_stream_copies, stream_topic_files

    # Offsets at the edges of blocks; every record carries odd columns that have to arrive unchanged.
    offsets = [0, 1, 32768, 32769, 65536, 70_000]
    rows = [
        (None if o % 2 else b"\xff", None if p else b"\x00v", "t", p, o, T0.replace(microsecond=o % 1000 + 1), None if o == 1 else 0,
         [("h\n", b"\xfe"), (None, None)] if o else None)
        for p in (0, 1) for o in offsets
    ]
    landings = [rows[:5] + rows[:2], rows[3:9], rows, rows[::-1] + rows]
    for run in range(2):
        for i, landed in list(enumerate(landings))[2 * run : 2 * run + 2]:
            spark.createDataFrame(landed, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / f"{i}"))
        source = stream_topic_files(spark, str(tmp_path / "in"), max_files_per_trigger=1, recursive=True)
        query = drop_stream_copies(source).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp"))
        query.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.schema.simpleString() == spark.createDataFrame([], TOPIC_RECORD_SCHEMA).schema.simpleString()
    got = sorted(map(repr, back.collect()))
    assert got == sorted(map(repr, spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).collect()))


def test_repeated_failure_frame_needs_both_strings(spark):
    from keyroute.operators.reports import repeated_deliveries

    # A failure frame whose error text is cut short, delivered twice.
    cut = brute.frame(206, "t1", "That key was BAD")[:-3]
    rows = [(b"bad", cut, "failed-transactions", 0, o, T0, 0, None) for o in (1, 2)]
    rows += [(b"k", brute.frame(205, "t2"), "charge-topic", 0, o, T0, 0, None) for o in (1, 2)]
    outputs = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    # Input records decode as transactions whatever their topic field says.
    inputs = records(spark, [(3, o, b"k", brute.frame(101, "t3")) for o in (4, 5)]).withColumn("topic", F.lit("other"))
    got = repeated_deliveries(inputs, outputs).collect()
    assert sorted((r["topic"], r["copies"], r["txn_id"]) for r in got) == [
        ("charge-topic", 2, "t2"),
        ("failed-transactions", 2, None),
        ("other", 2, "t3"),
    ]


def test_fixed_start_positions(spark):
    rows = [(p, o, b"k", brute.frame(101, "x")) for p in (0, 1, 2) for o in range(5)]
    txns = records(spark, rows)
    starts = {0: 3, 1: 9}
    keep_all = positions.after_start_offsets(txns, starts, "all").collect()
    assert sorted((r["partition"], r["offset"]) for r in keep_all) == [(0, 3), (0, 4)] + [
        (2, o) for o in range(5)
    ]
    listed = positions.after_start_offsets(txns, starts, "none").collect()
    assert sorted((r["partition"], r["offset"]) for r in listed) == [(0, 3), (0, 4)]
    assert positions.after_start_offsets(txns, {}, "none").count() == 0
    assert positions.kafka_starting_offsets("t", {1: 9, 0: 3}) == '{"t": {"0": 3, "1": 9}}'


def test_capped_read_across_partitions(spark):
    rows = [(p, o, b"k", brute.frame(101, f"{p}-{o}")) for p in (2, 0, 5) for o in range(0, 12, 3)]
    df = records(spark, rows + rows[:4] * 3)
    got = [(r["partition"], r["offset"]) for r in reads.first_records(df, 6).orderBy("partition", "offset").collect()]
    assert got == [(0, 0), (0, 3), (0, 6), (0, 9), (2, 0), (2, 3)]
    assert reads.first_records(df, 12).count() == 12
    assert reads.first_records(df, 13).count() == 12


def test_key_snapshot_across_batches_and_restart(spark, tmp_path):
    from keyroute.sources.topics import stream_topic_files
    from keyroute.streaming.tables import read_key_snapshot, start_key_snapshot

    def tx(o, k, t):
        return (0, o, k, None if t is None else brute.frame(101, t))

    batches = [
        [tx(5, b"a", "a5"), tx(2, b"b", "b2"), tx(9, b"c", None)],
        [tx(1, b"a", "a1"), tx(3, b"b", None), tx(4, b"c", "c4"), tx(6, None, "n6")],
        [tx(7, b"b", "b7"), tx(2, b"b", "b2"), tx(8, b"d", None), tx(10, b"a", None), tx(11, b"a", "a11")],
    ]
    landed = tmp_path / "landed"
    changes = str(tmp_path / "changes")
    assert read_key_snapshot(spark, changes).count() == 0

    def run():
        source = stream_topic_files(spark, str(landed), max_files_per_trigger=1, recursive=True)
        query = start_key_snapshot(source, changes, str(tmp_path / "cp"))
        query.awaitTermination(120)
        assert query.exception() is None

    for i, rows in enumerate(batches[:2]):
        records(spark, rows).coalesce(1).write.parquet(str(landed / f"b{i}"))
    run()
    records(spark, batches[2]).coalesce(1).write.parquet(str(landed / "b2"))
    run()
    got = sorted((bytes(r["key"]), r["src_offset"], r["txn_id"]) for r in read_key_snapshot(spark, changes).collect())
    assert got == [(b"a", 11, "a11"), (b"b", 7, "b7")]


def test_charge_ledger_across_batches_and_restart(spark, tmp_path):
    from keyroute.sources.topics import stream_topic_files
    from keyroute.streaming.tables import read_charge_ledger, read_charge_quarantine, start_charge_ledger

    def charge(offset, key, txn_id, minute):
        value = brute.frame(205, txn_id) if txn_id else b"\x00"
        return (key, value, "charge-topic", 0, offset, T0.replace(minute=minute), 0, None)

    # Made-up charges, some delivered again in a later batch, and one frame cut short on purpose.
    batches = [[charge(1, b"a", "t1", 5), charge(2, None, "t2", 6)], [charge(3, b"a", "t1", 2), charge(4, b"b", None, 7)], [charge(5, None, "t2", 9), charge(1, b"a", "t1", 5)]]
    charges = str(tmp_path / "charges")
    assert read_charge_ledger(spark, charges).count() == 0
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landed" / f"b{i}"))
        source = stream_topic_files(spark, str(tmp_path / "landed"), recursive=True)
        query = start_charge_ledger(source, charges, str(tmp_path / "cp"))
        query.awaitTermination()
        assert query.exception() is None
    got = {(r["key"] and bytes(r["key"]), r["txn_id"], r["ts"].minute) for r in read_charge_ledger(spark, charges).collect()}
    assert got == {(b"a", "t1", 2), (None, "t2", 6)}
    assert [(r["src_offset"], r["decode_error"]) for r in read_charge_quarantine(spark, charges).collect()] == [(4, "short_header")]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=12, max_size=12), st.randoms(use_true_random=False))
def test_stream_matches_batch_for_any_split(spark, tmp_path_factory, assignment, rnd):
    from keyroute.sources.topics import stream_topic_files
    from keyroute.streaming.routing import JobPaths, RoutingSettings, read_routed_output, routed_rows
    from keyroute.streaming.routing import run_until_caught_up, start_file_sink

    # Keys and values made up for the test; b"\x01" is a deliberately short frame.
    keys = [b"bad", b"good", None, b"BAD", b""]
    rows = [(o % 3, o, rnd.choice(keys), rnd.choice([brute.frame(101, f"t{o}"), None, b"\x01"])) for o in range(12)]
    # Each record lands in the file its assignment names; some also land a second time.
    files = [[r for r, a in zip(rows, assignment) if a == i] for i in range(4)]
    files[rnd.randrange(4)] += rnd.sample(rows, 3)
    root = tmp_path_factory.mktemp("split")
    for i, part in enumerate(files):
        if part:
            records(spark, part).coalesce(1).write.parquet(str(root / "landed" / f"f{i}"))
    settings = RoutingSettings("split", max_files_per_trigger=1)
    paths = JobPaths.for_application(str(root / "apps"), "split")
    source = stream_topic_files(spark, str(root / "landed"), max_files_per_trigger=1, recursive=True)
    run_until_caught_up(start_file_sink(routed_rows(source, settings), paths))
    streamed = sorted(tuple(r) for r in read_routed_output(spark, paths.output).select("src_offset", "route", "error").collect())
    batched = sorted(tuple(r) for r in routed_rows(records(spark, rows), settings).select("src_offset", "route", "error").collect())
    assert streamed == batched


def test_service_routes_a_landed_folder(spark, tmp_path, data_root):
    import os
    import shutil

    from keyroute.streaming import service

    landed = tmp_path / "landed"
    landed.mkdir()
    shutil.copy(os.path.join(data_root, "sf0.001", "txn_records.parquet"), landed / "part-0.parquet")
    args = ["--application-id", "svc", "--input", str(landed), "--output-root", str(tmp_path / "out"), "--available-now"]
    assert service.main(args) == 0
    got = spark.read.parquet(str(tmp_path / "out" / "svc" / "output"))
    want = brute.routed(os.path.join(data_root, "sf0.001"))
    assert sorted((r["src_partition"], r["src_offset"], r["route"]) for r in got.collect()) == sorted(
        (p, o, v[2]) for (p, o), v in want.items()
    )


def test_sizing_conf():
    from keyroute.session import sizing_conf

    small = sizing_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = sizing_conf(100 << 40)
    assert big["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 << 20)


def test_scoped_conf_restores_the_session(spark):
    from keyroute.session import scoped_conf, state_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert state_partitions(spark) >= 8


def test_first_matching_rule_wins(spark):
    from keyroute.operators.routing import Rule, branch_first_match

    # Keys made up for the test: short keys meet the first rule, "bad" only the second.
    rows = [(0, 0, b"bad", brute.frame(101, "a")), (0, 1, b"", brute.frame(101, "b")), (0, 2, b"ok", brute.frame(101, "c"))]
    txns = transactions(records(spark, rows))
    rules = [
        Rule(F.octet_length(F.col("key_bytes")) < 3, "key too short"),
        Rule(F.col("key_bytes") == F.lit(bytearray(b"bad")), "That key was BAD"),
    ]
    got = [(r["route"], r["error"]) for r in branch_first_match(txns, rules).orderBy("src_offset").collect()]
    assert got == [("failed", "That key was BAD"), ("failed", "key too short"), ("failed", "key too short")]
    assert [r["route"] for r in branch_first_match(txns, []).collect()] == ["charge"] * 3


def test_lag_counts_later_blocks_for_every_group(spark):
    from keyroute.operators.positions import consumer_lag

    # Offsets 20 to 39 are missing: two commits lie in blocks without records, one behind the end.
    offsets = [*range(20), *range(40, 55)]
    committed = {"a": 0, "b": 13, "c": 25, "d": 39, "e": 54, "f": 90}
    commits = spark.createDataFrame(
        [(i, g, "t", 0, o, T0) for i, (g, o) in enumerate(committed.items())],
        "commit_id LONG, group_id STRING, topic STRING, partition INT, committed_offset LONG, committed_at TIMESTAMP",
    )
    found = consumer_lag(commits, records(spark, [(0, o, b"k", b"v") for o in offsets + offsets[:9]]), "t", block_size=10).collect()
    assert {r["group_id"]: r["lag_records"] for r in found} == {g: sum(o >= c for o in offsets) for g, c in committed.items()}


def test_lag_is_unknown_for_an_empty_partition(spark):
    from keyroute.operators.positions import consumer_lag

    commits = spark.sql("select 1L as commit_id, 'g' as group_id, 't' as topic, 0 as partition, 5L as committed_offset, now() as committed_at")
    records = spark.sql("select 1 as partition, 2L as offset")
    row = consumer_lag(commits, records, "t").first()
    assert (row["end_offset"], row["offset_lag"], row["lag_records"]) == (None, None, 0)


def test_hours_are_utc_in_any_session(spark):
    from keyroute.operators.reports import hourly_route_counts
    from keyroute.session import scoped_conf

    with scoped_conf(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        rows = spark.sql("select timestamp_micros(3600000000L * h + 60000000L * m) as ts, 'charge' as route from values (1, 10), (1, 50), (2, 5) as t(h, m)")
        assert sorted(r["records"] for r in hourly_route_counts(rows).collect()) == [1, 2]
