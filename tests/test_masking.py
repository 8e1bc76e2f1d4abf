"""Masked topic copies: nothing readable stays, and everything routes as before."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from keyroute.operators.masking import keyed_digest
from keyroute.plans import batch
from keyroute.streaming.routing import RoutingSettings, routed_rows
from tests import brute
from tests.test_queries import ROUTED_KEY, collect


def test_digest_is_an_hmac(spark):
    rows = spark.createDataFrame([(b"",), (b"account",), (b"\xff" * 200,)], "data BINARY")
    for secret in (b"k", b"long" * 40):
        for row in rows.select("data", keyed_digest(F.col("data"), secret).alias("found")).collect():
            assert row["found"] == hmac.new(secret, bytes(row["data"]), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_masked_topic_copy(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    copy = batch.masked_topic_copy(spark, tables).cache()
    got, want = collect(copy, ROUTED_KEY), brute.txns(tables)
    assert set(got) == set(want)
    texts = {t["key_bytes"] for t in want.values()} | {t["txn_id"].encode() for t in want.values() if t["txn_id"] is not None}
    masks = {"key": {}, "txn_id": {}}
    for pos, t in want.items():
        g = got[pos]
        assert g["ts"] == t["ts"]
        if t["key_bytes"] in (None, b"bad"):
            assert g["key"] == t["key_bytes"]
        else:
            assert masks["key"].setdefault(t["key_bytes"], g["key"]) == g["key"]
        fields, error = brute.decode(g["value"], 101, 1) if g["value"] is not None else (None, "null_value")
        assert error == t["decode_error"]
        if error is None:
            assert g["value"] == brute.frame(101, fields[0])
            assert masks["txn_id"].setdefault(t["txn_id"], fields[0].encode()) == fields[0].encode()
        elif g["value"] is not None:
            assert len(g["value"]) <= 6
    for own in masks.values():
        assert len(set(own.values())) == len(own) and not set(own.values()) & texts

    landed = copy.select(
        "key", "value", F.lit("transaction-topic").alias("topic"), F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"), F.col("ts").alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("array<struct<key: string, value: binary>>").alias("headers"),
    )
    routes = collect(routed_rows(landed, RoutingSettings("masked")), ROUTED_KEY)
    assert {pos: (r["route"], r["error"]) for pos, r in routes.items()} == {pos: row[2:4] for pos, row in brute.routed(tables).items()}
