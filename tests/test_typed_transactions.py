"""Typed landing of transactions written under several schema versions."""

from __future__ import annotations

import os

import pytest

from keyroute.functions.wire import decode_registered_frame
from keyroute.plans import streams
from tests import brute
from tests.test_queries import ROUTED_KEY, collect


def zigzag(number: int) -> bytes:
    """A 64-bit number as a zigzag varint."""
    raw, out = (number << 1) ^ (number >> 63), b""
    raw &= (1 << 64) - 1
    while raw > 127:
        out, raw = out + bytes([raw & 127 | 128]), raw >> 7
    return out + bytes([raw])


def test_long_fields_keep_their_sign_and_size(spark):
    numbers = [0, 1, -1, 63, -64, 64, 2**34, -(2**34) - 1, 2**62, 2**63 - 1, -(2**63)]
    layouts = {7: [("amount", "long"), ("name", "string")], 8: [("name", "string")]}
    rows = [(i, b"\0\0\0\0\7" + zigzag(n) + brute.varint(1) + b"x") for i, n in enumerate(numbers)]
    rows.append((99, b"\0\0\0\0\x08" + brute.varint(1) + b"y"))
    found = decode_registered_frame(spark.createDataFrame(rows, "i INT, value BINARY"), "value", layouts, "amount", "name")
    got = {r["i"]: (r["amount"], r["name"], r["decode_error"]) for r in found.collect()}
    assert got == {i: (n, "x", None) for i, n in enumerate(numbers)} | {99: (None, "y", None)}


def all_fields(value: bytes, layout) -> dict:
    """Every field of a readable frame."""
    pos, out = 5, {}

    def number():
        nonlocal pos
        raw = shift = 0
        while True:
            byte, pos = value[pos], pos + 1
            raw, shift = raw | (byte & 127) << shift, shift + 7
            if byte < 128:
                raw &= (1 << 64) - 1
                return (raw >> 1) ^ -(raw & 1)

    for name, kind in layout:
        if kind == "long":
            out[name] = number()
        elif kind == "string" or number():
            size = number()
            out[name], pos = brute.text(value[pos : pos + size]), pos + size
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_typed_transactions(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    layouts, want = brute.region_layouts(tables), {}
    versions = {r["schema_id"]: r["version"] for r in brute.load(tables, "region_schemas")}
    for pos, r in brute.distinct(brute.load(tables, "region_records")).items():
        if brute.decode_registered(r["value"], layouts)[1] is None:
            number = int.from_bytes(r["value"][1:5], "big")
            fields = all_fields(bytes(r["value"]), layouts[number])
            want[pos] = (brute.text(r["key"]), versions[number], *[fields.get(f) for f in ("txn_id", "amount_minor", "channel", "memo")], r["timestamp"])
    got = collect(streams.typed_transactions_stream(spark, tables), ROUTED_KEY)
    names = ("key", "schema_version", "txn_id", "amount_minor", "channel", "memo", "ts")
    assert {pos: tuple(g[n] for n in names) for pos, g in got.items()} == want
