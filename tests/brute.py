"""Brute-force, row-at-a-time statements of what each query returns.

These are deliberately naive Python loops over whole tables loaded with
pyarrow, written straight from the rules, so they share no code with the
Spark implementation they check.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

BAD_MESSAGE = "That key was BAD"
IDS = {"transaction-topic": 101, "charge-topic": 205, "failed-transactions": 206}
# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def load(tables_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def distinct(rows, keys=("partition", "offset")):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[k] for k in keys), r)
    return out


def read_varint(b: bytes, pos: int):
    n = 0
    for i in range(5):
        if pos + i >= len(b):
            return None, "truncated"
        c = b[pos + i]
        n |= (c & 0x7F) << (7 * i)
        if c < 0x80:
            return ((n >> 1) ^ -(n & 1), i + 1), None
    return None, "bad_length"


def decode(value, schema_id: int, n_fields: int):
    """(fields, error) of one framed value."""
    if value is None:
        return None, "null_value"
    b = bytes(value)
    if len(b) < 5:
        return None, "short_header"
    if b[0] != 0:
        return None, "bad_magic"
    if int.from_bytes(b[1:5], "big") != schema_id:
        return None, "unknown_schema"
    pos, out = 5, []
    for _ in range(n_fields):
        got, err = read_varint(b, pos)
        if err:
            return None, err
        length, k = got
        if length < 0:
            return None, "bad_length"
        if len(b) - (pos + k) < length:
            return None, "truncated"
        out.append(b[pos + k : pos + k + length].decode("utf-8", errors="replace"))
        pos += k + length
    return out, None


def decode_registered(value, layouts: dict[int, list]):
    """(txn_id, error) of a frame of any schema in ``layouts``, {id: [(name, type), ...]} in field order."""
    if value is None or len(value) < 5 or value[0] != 0:
        return None, decode(value, -1, 0)[1]
    b, pos, found = bytes(value), 5, None
    layout = layouts.get(int.from_bytes(b[1:5], "big"))
    if layout is None:
        return None, "unknown_schema"
    for name, kind in layout:
        if kind == "long":
            end = next((i for i in range(pos, min(len(b), pos + 10)) if b[i] < 0x80), None)
            if end is None:
                return None, "bad_length" if len(b) - pos >= 10 else "truncated"
            pos = end + 1
            continue
        if kind == ["null", "string"]:
            got, err = read_varint(b, pos)
            if err or got[0] not in (0, 1):
                return None, err or "bad_length"
            pos += got[1]
            if got[0] == 0:
                continue
        got, err = read_varint(b, pos)
        if err or got[0] < 0:
            return None, err or "bad_length"
        start = pos + got[1]
        if len(b) - start < got[0]:
            return None, "truncated"
        pos = start + got[0]
        if name == "txn_id":
            found = text(b[start:pos])
    return found, None


def region_layouts(tables_dir, versions=None):
    return {
        r["schema_id"]: [(f["name"], f["type"]) for f in json.loads(r["schema_text"])["fields"]]
        for r in load(tables_dir, "region_schemas")
        if r["subject"] == "transaction-topic-value" and (versions is None or r["version"] in versions)
    }


def region_routed(tables_dir, versions=None):
    """The second region's records routed: {(partition, offset): (key, txn_id, route, error, value, ts)}."""
    newest = {r["subject"]: r["schema_id"] for r in sorted(load(tables_dir, "region_schemas"), key=lambda r: r["version"])}
    layouts, out = region_layouts(tables_dir, versions), {}
    for pos, r in distinct(load(tables_dir, "region_records")).items():
        txn_id, error = decode_registered(r["value"], layouts)
        route, value = "quarantine", None
        if error is None and r["key"] == b"bad":
            route, error = "failed", BAD_MESSAGE
            value = frame(newest["failed-transactions-value"], txn_id, error)
        elif error is None:
            route, value = "charge", frame(newest["charge-topic-value"], txn_id)
        out[pos] = (text(r["key"]), txn_id, route, error, value, r["timestamp"])
    return out


def varint(n: int) -> bytes:
    z = 2 * n
    out = bytearray()
    while True:
        if z >> 7:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


def frame(schema_id: int, *fields: str) -> bytes:
    body = b"".join(varint(len(f.encode())) + f.encode() for f in fields)
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def txns(tables_dir):
    """Distinct input records decoded: {(partition, offset): dict}."""
    out = {}
    for pos, r in distinct(load(tables_dir, "txn_records")).items():
        fields, err = decode(r["value"], 101, 1)
        out[pos] = {
            "key_bytes": None if r["key"] is None else bytes(r["key"]),
            "key": text(r["key"]),
            "value": None if r["value"] is None else bytes(r["value"]),
            "txn_id": fields[0] if fields else None,
            "decode_error": err,
            "ts": r["timestamp"],
        }
    return out


def routed(tables_dir):
    out = {}
    for pos, t in txns(tables_dir).items():
        if t["decode_error"] is not None:
            route, error, value = "quarantine", t["decode_error"], None
        elif t["key_bytes"] == b"bad":
            route, error = "failed", BAD_MESSAGE
            value = frame(206, t["txn_id"], error)
        else:
            route, error, value = "charge", None, frame(205, t["txn_id"])
        out[pos] = (t["key"], t["txn_id"], route, error, value, t["ts"])
    return out


def sink(tables_dir):
    out = {}
    for pos, r in distinct(load(tables_dir, "sink_records"), ("topic", "partition", "offset")).items():
        failure = r["topic"] == "failed-transactions"
        fields, err = decode(r["value"], IDS.get(r["topic"], -1), 2 if failure else 1)
        out[pos] = {
            "key_bytes": None if r["key"] is None else bytes(r["key"]),
            "key": text(r["key"]),
            "txn_id": fields[0] if fields else None,
            "error": fields[1] if fields and failure else None,
            "decode_error": err,
            "ts": r["timestamp"],
            "value": bytes(r["value"]),
        }
    return out


def parse_line(line: str):
    """(key, txn_id, parse_error) of one text line."""
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if ":" not in line:
        return None, None, "no_separator"
    key, rest = line.split(":", 1)
    try:
        obj = json.loads(rest, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)), parse_int=str, parse_float=str)
    except ValueError:
        return None, None, "bad_json"
    if not isinstance(obj, dict):
        return None, None, "bad_json"
    v = obj.get("txn_id")
    if isinstance(v, bool) or v is None:
        return None, None, "missing_txn_id"
    if isinstance(v, str):
        return key, v, None
    return None, None, "missing_txn_id"


def route_line(key, txn_id, err):
    if err:
        return "quarantine", err, None
    if key == "bad":
        return "failed", BAD_MESSAGE, frame(206, txn_id, BAD_MESSAGE)
    return "charge", None, frame(205, txn_id)


def json_obj(**fields) -> str:
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def latest_commits(tables_dir, topic="transaction-topic"):
    best = {}
    for c in load(tables_dir, "group_offsets"):
        if c["topic"] != topic:
            continue
        k = (c["group_id"], c["partition"])
        if k not in best or (c["committed_at"], c["commit_id"]) > (best[k]["committed_at"], best[k]["commit_id"]):
            best[k] = c
    return best


def near_bad(key):
    if key is None or key == "bad":
        return False
    return key.strip(WHITE_SPACE).lower() == "bad"


def hot_keys(tables_dir, k=10):
    t = txns(tables_dir)
    counts = Counter(v["key_bytes"] for v in t.values() if v["key_bytes"] is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, kb, text(kb), n, n / len(t)) for i, (kb, n) in enumerate(ranked)]


def out_of_order(tables_dir):
    by_part = defaultdict(list)
    for (p, o), r in distinct(load(tables_dir, "txn_records")).items():
        by_part[p].append((o, r["timestamp"]))
    out = {}
    for p, rows in by_part.items():
        best = None
        for o, ts in sorted(rows):
            if best is not None and ts < best:
                out[(p, o)] = (ts, best, (best - ts) / dt.timedelta(seconds=1))
            best = ts if best is None else max(best, ts)
    return out


def offset_resets(tables_dir):
    groups = defaultdict(list)
    for c in load(tables_dir, "group_offsets"):
        groups[(c["group_id"], c["topic"], c["partition"])].append(c)
    out = {}
    for (g, t, p), cs in groups.items():
        cs.sort(key=lambda c: (c["committed_at"], c["commit_id"]))
        for prev, cur in zip(cs, cs[1:]):
            if cur["committed_offset"] < prev["committed_offset"]:
                out[cur["commit_id"]] = (g, t, p, prev["committed_offset"], cur["committed_offset"], cur["committed_at"])
    return out


def close(a, b, rel=1e-9):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def line_of(key_text, payload: str) -> str:
    return ("null" if key_text is None else key_text) + ":" + payload
