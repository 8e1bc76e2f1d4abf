"""Whole-table checks of every query against the brute-force statements.

Runs on the small scale factor and on the table copy that adds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from keyroute.plans import batch, streams
from tests import brute

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def collect(df, key_cols):
    out = {}
    for r in df.collect():
        d = {k: norm(v) for k, v in r.asDict().items()}
        key = tuple(d[k] for k in key_cols)
        assert key not in out, f"key {key} appears twice"
        out[key] = d
    return out


def test_decode_transactions(spark, tables):
    got = collect(batch.decode_transactions(spark, tables), ["src_partition", "src_offset"])
    want = brute.txns(tables)
    assert set(got) == set(want)
    for pos, t in want.items():
        g = got[pos]
        assert (g["key"], g["txn_id"], g["decode_error"], g["ts"]) == (t["key"], t["txn_id"], t["decode_error"], t["ts"])


def test_decode_sink_records(spark, tables):
    got = collect(batch.decode_sink_records(spark, tables), ["topic", "src_partition", "src_offset"])
    want = brute.sink(tables)
    assert set(got) == set(want)
    for pos, s in want.items():
        g = got[pos]
        assert (g["key"], g["txn_id"], g["error"], g["decode_error"], g["ts"]) == (
            s["key"], s["txn_id"], s["error"], s["decode_error"], s["ts"]
        )


def test_flag_and_branches(spark, tables):
    t = brute.txns(tables)
    flags = collect(batch.flag_bad_keys(spark, tables), ["src_partition", "src_offset"])
    assert {p: g["is_bad"] for p, g in flags.items()} == {p: v["key_bytes"] == b"bad" for p, v in t.items()}
    branches = collect(batch.branch_first_match(spark, tables), ["src_partition", "src_offset"])
    readable = {p: v for p, v in t.items() if v["decode_error"] is None}
    assert set(branches) == set(readable)
    for p, v in readable.items():
        bad = v["key_bytes"] == b"bad"
        assert branches[p]["route"] == ("failed" if bad else "charge")
        assert branches[p]["error"] == (brute.BAD_MESSAGE if bad else None)
        assert branches[p]["txn_id"] == v["txn_id"]
    charges = collect(batch.to_charges(spark, tables), ["src_partition", "src_offset"])
    failures = collect(batch.to_failures(spark, tables), ["src_partition", "src_offset"])
    assert set(charges) | set(failures) == set(readable)
    assert not set(charges) & set(failures)
    assert all(f["error"] == brute.BAD_MESSAGE for f in failures.values())


def check_routed(got, want):
    assert set(got) == set(want)
    for pos, (key, txn_id, route, error, value, ts) in want.items():
        g = got[pos]
        assert (g["key"], g["txn_id"], g["route"], g["error"], g["out_value"], g["ts"]) == (
            key, txn_id, route, error, value, ts
        ), pos


ROUTED_KEY = ["src_partition", "src_offset"]


def test_route_batch_and_stream(spark, tables):
    want = brute.routed(tables)
    check_routed(collect(batch.route_transactions_batch(spark, tables), ROUTED_KEY), want)
    check_routed(collect(streams.route_transactions_stream(spark, tables), ROUTED_KEY), want)
    check_routed(collect(streams.replay_routing_new_application(spark, tables), ROUTED_KEY), want)


def test_route_strict_fails_on_undecodable(spark, tables):
    with pytest.raises(Exception, match="undecodable record"):
        streams.route_transactions_strict(spark, tables)


def test_route_from_positions(spark, tables):
    want = brute.routed(tables)
    starts = {p: c["committed_offset"] for (g, p), c in brute.latest_commits(tables).items() if g == "txn-router"}
    expect = {pos: v for pos, v in want.items() if pos[1] >= starts.get(pos[0], -1)}
    check_routed(collect(streams.route_from_group_offsets(spark, tables), ROUTED_KEY), expect)
    since = dt.datetime(2026, 3, 20)
    first = {}
    for (p, o), r in brute.distinct(brute.load(tables, "txn_records")).items():
        if r["timestamp"] >= since:
            first[p] = min(first.get(p, o), o)
    expect = {pos: v for pos, v in want.items() if pos[0] in first and pos[1] >= first[pos[0]]}
    check_routed(collect(streams.replay_from_timestamp(spark, tables), ROUTED_KEY), expect)


def test_lines(spark, tables):
    lines = brute.load(tables, "txn_lines")
    got = collect(batch.ingest_keyed_lines(spark, tables), ["line_id"])
    assert set(got) == {(r["line_id"],) for r in lines}
    summary = defaultdict(lambda: [0, None])
    for r in lines:
        key, txn_id, err = brute.parse_line(r["line"])
        g = got[(r["line_id"],)]
        assert (g["key"], g["txn_id"], g["parse_error"]) == (key, txn_id, err), r["line"]
        if err:
            s = summary[(r["file_name"], err)]
            s[0] += 1
            s[1] = r["line_no"] if s[1] is None else min(s[1], r["line_no"])
    got_summary = collect(batch.ingest_lines_error_summary(spark, tables), ["file_name", "parse_error"])
    assert {k: [v["lines"], v["first_line_no"]] for k, v in got_summary.items()} == dict(summary)
    routed = collect(streams.route_keyed_lines_stream(spark, tables), ["line_id"])
    for r in lines:
        key, txn_id, err = brute.parse_line(r["line"])
        route, error, value = brute.route_line(key, txn_id, err)
        g = routed[(r["line_id"],)]
        assert (g["key"], g["txn_id"], g["route"], g["error"], g["out_value"]) == (key, txn_id, route, error, value)


def test_backfill(spark, tables):
    reqs = brute.distinct(brute.load(tables, "txn_backfill"), ("batch_id", "row_no"))
    pub = collect(batch.publish_backfill(spark, tables), ["batch_id", "row_no"])
    rej = collect(batch.backfill_rejects(spark, tables), ["batch_id", "row_no"])
    assert set(pub) | set(rej) == set(reqs) and not set(pub) & set(rej)
    for k, r in reqs.items():
        if r["txn_id"] is None:
            assert rej[k]["key"] == r["key"] and rej[k]["reason"] == "missing_txn_id"
        else:
            assert pub[k]["out_key"] == (None if r["key"] is None else r["key"].encode())
            assert pub[k]["out_value"] == brute.frame(101, r["txn_id"])


def test_exports(spark, tables):
    t = brute.txns(tables)
    want = {}
    for pos, v in t.items():
        if v["decode_error"] == "null_value":
            want[pos] = brute.line_of(v["key"], "null")
        elif v["decode_error"] is None:
            want[pos] = brute.line_of(v["key"], brute.json_obj(txn_id=v["txn_id"]))
    got = collect(batch.export_keyed_lines(spark, tables), ["src_partition", "src_offset"])
    assert {k: g["line"] for k, g in got.items()} == want
    want = {}
    for pos, s in brute.sink(tables).items():
        if s["decode_error"] is None:
            body = (
                brute.json_obj(txn_id=s["txn_id"], error=s["error"])
                if pos[0] == "failed-transactions"
                else brute.json_obj(txn_id=s["txn_id"])
            )
            want[pos] = brute.line_of(s["key"], body)
    got = collect(batch.export_output_lines(spark, tables), ["topic", "src_partition", "src_offset"])
    assert {k: g["line"] for k, g in got.items()} == want


def test_batch_read_capped(spark, tables):
    t = brute.txns(tables)
    first = sorted(t)[:100]
    got = batch.batch_read_capped(spark, tables).collect()
    assert [(r["src_partition"], r["src_offset"]) for r in got] == first
    for r in got:
        v = t[(r["src_partition"], r["src_offset"])]
        assert (r["key"], r["txn_id"], r["decode_error"]) == (v["key"], v["txn_id"], v["decode_error"])


def latest_by_key(rows, group):
    last = {}
    for r in rows.values():
        if r["key"] is None:
            continue
        k = tuple(r[g] for g in group) + (bytes(r["key"]),)
        if k not in last or r["offset"] > last[k]["offset"]:
            last[k] = r
    return last


def test_compaction(spark, tables):
    recs = brute.distinct(brute.load(tables, "txn_records"))
    last = latest_by_key(recs, ["partition"])
    want = {}
    for (p, kb), r in last.items():
        if r["value"] is not None:
            fields, err = brute.decode(r["value"], 101, 1)
            want[(p, kb)] = (r["offset"], fields[0] if fields else None, err, r["timestamp"])
    got = collect(batch.compact_topic_snapshot(spark, tables), ["src_partition", "key"])
    assert {k: (g["src_offset"], g["txn_id"], g["decode_error"], g["ts"]) for k, g in got.items()} == want
    snap = collect(streams.upsert_key_snapshot_stream(spark, tables), ["src_partition", "key"])
    assert {k: (g["src_offset"], g["txn_id"], g["decode_error"], g["ts"]) for k, g in snap.items()} == want
    counts = Counter((r["partition"], bytes(r["key"])) for r in recs.values() if r["key"] is not None)
    deleted = {
        k: (brute.text(k[1]), r["offset"], r["timestamp"], counts[k] - 1) for k, r in last.items() if r["value"] is None
    }
    got = collect(batch.deleted_keys(spark, tables), ["src_partition", "key"])
    assert {k: (g["key_text"], g["deleted_offset"], g["ts"], g["earlier_records"]) for k, g in got.items()} == deleted
    sink = brute.distinct(brute.load(tables, "sink_records"), ("topic", "partition", "offset"))
    last = latest_by_key(sink, ["topic", "partition"])
    want = {}
    for (topic, p, kb), r in last.items():
        failure = topic == "failed-transactions"
        fields, err = brute.decode(r["value"], brute.IDS[topic], 2 if failure else 1)
        want[(topic, p, kb)] = (
            r["offset"], fields[0] if fields else None, fields[1] if fields and failure else None, err, r["timestamp"]
        )
    got = collect(batch.compact_output_topics(spark, tables), ["topic", "src_partition", "key"])
    assert {k: (g["src_offset"], g["txn_id"], g["error"], g["decode_error"], g["ts"]) for k, g in got.items()} == want


def test_repeated_deliveries(spark, tables):
    recs = list(brute.distinct(brute.load(tables, "txn_records") + brute.load(tables, "sink_records"),
                               ("topic", "partition", "offset")).values())
    groups = defaultdict(list)
    for r in recs:
        if r["value"] is not None:
            key = None if r["key"] is None else bytes(r["key"])
            groups[(r["topic"], r["partition"], key, bytes(r["value"]))].append(r["offset"])
    want = {}
    for (topic, p, key, value), offs in groups.items():
        if len(offs) >= 2:
            fields, _ = brute.decode(value, brute.IDS[topic], 2 if topic == "failed-transactions" else 1)
            want[(topic, p, key, value)] = (len(offs), min(offs), max(offs), fields[0] if fields else None)
    got = collect(batch.repeated_deliveries(spark, tables), ["topic", "src_partition", "key", "value"])
    assert {k: (g["copies"], g["first_offset"], g["last_offset"], g["txn_id"]) for k, g in got.items()} == want


def test_double_charges_and_reconcile(spark, tables):
    routed = brute.routed(tables)
    per_id = defaultdict(list)
    for key, txn_id, route, _e, _v, ts in routed.values():
        if route == "charge":
            per_id[txn_id].append((key, ts))
    want = {
        (i,): (len(v), len({k for k, _ in v}), min(t for _, t in v), max(t for _, t in v))
        for i, v in per_id.items()
        if len(v) >= 2
    }
    got = collect(batch.double_charge_candidates(spark, tables), ["txn_id"])
    assert {k: (g["charges"], g["keys"], g["first_ts"], g["last_ts"]) for k, g in got.items()} == want
    expected = Counter((route, key, txn_id) for key, txn_id, route, *_ in routed.values() if route != "quarantine")
    found = Counter(
        ("charge" if pos[0] == "charge-topic" else "failed", s["key"], s["txn_id"])
        for pos, s in brute.sink(tables).items()
        if s["decode_error"] is None
    )
    want = {k: (expected[k], found[k]) for k in set(expected) | set(found) if expected[k] != found[k]}
    got = collect(batch.reconcile_legacy_outputs(spark, tables), ["route", "key", "txn_id"])
    assert {k: (g["expected"], g["found"]) for k, g in got.items()} == want


def test_key_reports(spark, tables):
    t = brute.txns(tables)
    near = defaultdict(lambda: [0, 0])
    for v in t.values():
        if brute.near_bad(v["key"]):
            near[(v["key"],)][0] += 1
            near[(v["key"],)][1] += v["decode_error"] is None
    got = collect(batch.near_bad_keys(spark, tables), ["key"])
    assert {k: [g["records"], g["decodable"]] for k, g in got.items()} == dict(near)
    got = [tuple(norm(x) for x in r) for r in batch.hot_keys_top_k(spark, tables).orderBy("rank").collect()]
    want = brute.hot_keys(tables)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(brute.close(g[4], w[4]) for g, w in zip(got, want))
    recs = brute.distinct(brute.load(tables, "txn_records"))
    keys, counts = defaultdict(set), Counter()
    for (p, _o), r in recs.items():
        counts[p] += 1
        if r["key"] is not None:
            keys[p].add(bytes(r["key"]))
    got = collect(batch.key_cardinality_estimate(spark, tables), ["src_partition"])
    assert set(got) == {(p,) for p in counts}
    for (p,), g in got.items():
        assert g["records"] == counts[p]
        assert abs(g["distinct_keys_est"] - len(keys[p])) <= 0.05 * len(keys[p])


def test_partition_reports(spark, tables):
    routed = brute.routed(tables)
    t = brute.txns(tables)
    errors = Counter((p, v["decode_error"]) for (p, _o), v in t.items() if v["decode_error"])
    got = collect(batch.decode_error_summary(spark, tables), ["src_partition", "decode_error"])
    assert {k: g["records"] for k, g in got.items()} == dict(errors)
    per_part = defaultdict(Counter)
    hourly = Counter()
    for (p, _o), (_k, _t, route, _e, _v, ts) in routed.items():
        per_part[p][route] += 1
        hourly[(ts.replace(minute=0, second=0, microsecond=0), route)] += 1
    got = collect(batch.routing_counts_by_partition(spark, tables), ["src_partition"])
    assert {k[0]: (g["records"], g["charges"], g["failures"], g["quarantined"]) for k, g in got.items()} == {
        p: (sum(c.values()), c["charge"], c["failed"], c["quarantine"]) for p, c in per_part.items()
    }
    got = collect(batch.hourly_route_counts(spark, tables), ["hour", "route"])
    assert {k: g["records"] for k, g in got.items()} == dict(hourly)


def test_schema_id_usage(spark, tables):
    recs = brute.distinct(brute.load(tables, "txn_records") + brute.load(tables, "sink_records"),
                          ("topic", "partition", "offset"))
    registry = {r["schema_id"]: r for r in brute.load(tables, "schema_versions")}
    counts = Counter()
    for (topic, _p, _o), r in recs.items():
        v = r["value"]
        if v is not None and len(v) >= 5 and v[0] == 0:
            counts[(topic, int.from_bytes(bytes(v[1:5]), "big", signed=True))] += 1
    got = collect(batch.schema_id_usage(spark, tables), ["topic", "schema_id"])
    want = {
        k: ((registry.get(k[1]) or {}).get("subject"), (registry.get(k[1]) or {}).get("version"), n)
        for k, n in counts.items()
    }
    assert {k: (g["subject"], g["version"], g["records"]) for k, g in got.items()} == want


def test_offsets(spark, tables):
    recs = brute.distinct(brute.load(tables, "txn_records"))
    offsets = defaultdict(list)
    for p, o in recs:
        offsets[p].append(o)
    want = {}
    for (g, p), c in brute.latest_commits(tables).items():
        co = c["committed_offset"]
        end = max(offsets[p]) + 1 if offsets[p] else None
        lag = sum(1 for o in offsets[p] if o >= co)
        want[(g, p)] = (co, end, lag, None if end is None else max(end - co, 0))
    got = collect(batch.consumer_lag_by_partition(spark, tables), ["group_id", "partition"])
    assert {
        k: (g["committed_offset"], g["end_offset"], g["lag_records"], g["offset_lag"]) for k, g in got.items()
    } == want
    got = collect(batch.offset_resets(spark, tables), ["commit_id"])
    assert {
        k[0]: (g["group_id"], g["topic"], g["partition"], g["previous_offset"], g["committed_offset"], g["committed_at"])
        for k, g in got.items()
    } == brute.offset_resets(tables)
    got = collect(batch.out_of_order_records(spark, tables), ["src_partition", "src_offset"])
    want = brute.out_of_order(tables)
    assert set(got) == set(want)
    for k, (ts, prior, late) in want.items():
        g = got[k]
        assert (g["ts"], g["max_prior_ts"]) == (ts, prior) and brute.close(g["lateness_seconds"], late)


def test_landing(spark, tables):
    recs = brute.distinct(brute.load(tables, "txn_records"))
    got = collect(streams.stream_source_landing(spark, tables), ["src_partition", "src_offset"])
    assert set(got) == set(recs)
    for k, r in recs.items():
        g = got[k]
        assert g["key"] == (None if r["key"] is None else bytes(r["key"]))
        assert g["value"] == (None if r["value"] is None else bytes(r["value"]))
        assert g["ts"] == r["timestamp"]
        got_headers = None if g["headers"] is None else [(h["key"], bytes(h["value"])) for h in g["headers"]]
        want_headers = None if r["headers"] is None else [(h["key"], bytes(h["value"])) for h in r["headers"]]
        assert got_headers == want_headers


def test_broker_records(spark, tables):
    t = brute.txns(tables)
    want = Counter()
    for pos, (key, txn_id, route, error, value, _ts) in brute.routed(tables).items():
        kb = t[pos]["key_bytes"]
        if route == "quarantine":
            want[("transaction-quarantine", kb, t[pos]["value"], (("decode_error", error.encode()),))] += 1
        else:
            topic = "charge-topic" if route == "charge" else "failed-transactions"
            want[(topic, kb, value, None)] += 1
    got = Counter()
    for r in batch.route_to_broker_topics(spark, tables).collect():
        headers = None if r["headers"] is None else tuple((h["key"], bytes(h["value"])) for h in r["headers"])
        got[(r["topic"], norm(r["key"]), norm(r["value"]), headers)] += 1
    assert got == want


def test_registered_schemas(spark, tables):
    check_routed(collect(streams.route_registered_schemas(spark, tables), ROUTED_KEY), brute.region_routed(tables))


def test_charge_ledger(spark, tables):
    want = {}
    for r in brute.load(tables, "sink_records"):
        fields, error = brute.decode(r["value"], 205, 1)
        if r["topic"] == "charge-topic" and error is None:
            charge = (r["key"], fields[0])
            want[charge] = min(want.get(charge, r["timestamp"]), r["timestamp"])
    got = collect(streams.charge_ledger_stream(spark, tables), ["key", "txn_id"])
    assert {charge: g["ts"] for charge, g in got.items()} == want


def test_published_backfill_is_routed(spark, tables):
    requests = brute.distinct(brute.load(tables, "txn_backfill"), ("batch_id", "row_no"))
    requests = {k: r for k, r in requests.items() if r["txn_id"] is not None}
    got = collect(streams.route_published_backfill(spark, tables), ["batch_id", "row_no"])
    assert set(got) == set(requests)
    ends, homes, now = {}, defaultdict(set), defaultdict(set)
    for r in brute.load(tables, "txn_records"):
        ends[r["partition"]] = max(ends.get(r["partition"], -1), r["offset"])
        homes[r["key"]].add(r["partition"])
    for k, r in requests.items():
        g, failed = got[k], r["key"] == "bad"
        assert (g["key"], g["txn_id"], g["route"]) == (r["key"], r["txn_id"], "failed" if failed else "charge")
        assert g["error"] == (brute.BAD_MESSAGE if failed else None)
        assert g["out_value"] == (brute.frame(206, r["txn_id"], brute.BAD_MESSAGE) if failed else brute.frame(205, r["txn_id"]))
        assert g["src_offset"] > ends.get(g["src_partition"], -1)
        if r["key"] is not None:
            now[r["key"]].add(g["src_partition"])
            home = homes[r["key"].encode()]
            assert len(home) != 1 or home == {g["src_partition"]}
    assert all(len(partitions) == 1 for partitions in now.values())
    assert len({(g["src_partition"], g["src_offset"]) for g in got.values()}) == len(got)
    order = sorted(got.values(), key=lambda g: (g["src_partition"], g["batch_id"], g["row_no"]))
    for a, b in zip(order, order[1:]):
        if (a["src_partition"], a["batch_id"]) == (b["src_partition"], b["batch_id"]):
            assert a["src_offset"] < b["src_offset"]


def test_migrated_topic(spark, tables):
    new = {(r["subject"], r["schema_text"]): r["schema_id"] for r in reversed(brute.load(tables, "region_schemas"))}
    ids = {r["schema_id"]: new.get((r["subject"], r["schema_text"])) for r in brute.load(tables, "schema_versions")}
    want = {}
    for pos, r in brute.distinct(brute.load(tables, "txn_records")).items():
        value = r["value"]
        if value is not None:
            own = ids.get(int.from_bytes(value[1:5], "big")) if len(value) >= 5 and value[0] == 0 else None
            if own is None:
                continue
            value = b"\0" + own.to_bytes(4, "big") + value[5:]
        want[pos] = (r["key"], value, r["timestamp"])
    got = collect(batch.migrate_topic(spark, tables), ROUTED_KEY)
    assert {pos: (g["key"], g["value"], g["ts"]) for pos, g in got.items()} == want
    assert len({(g["new_partition"], g["new_offset"]) for g in got.values()}) == len(got)
    last = {}
    for (partition, _), g in sorted(got.items()):
        assert 0 <= g["new_partition"] < 24
        if g["key"] is not None:
            before = last.get((g["key"], partition), (g["new_partition"], -1))
            assert before[0] == g["new_partition"] and before[1] < g["new_offset"]
            last[g["key"], partition] = (g["new_partition"], g["new_offset"])
    assert len({(key, p) for (key, _), (p, _o) in last.items()}) == len({key for key, _ in last})
