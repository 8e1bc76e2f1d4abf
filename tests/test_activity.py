"""Missing offsets, retry bursts, heavy keys and unanswered transactions against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from keyroute.operators import activity, gaps
from keyroute.plans import batch, streams
from keyroute.sources.topics import TOPIC_RECORD_SCHEMA
from keyroute.streaming import answers
from tests import brute
from tests.test_queries import collect

SCALES = ["sf0.001", "sf0.01", "odd"]
START = dt.datetime(2026, 3, 1, 23, 55)


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def made_up_record(offset, seconds=0, txn_id="a", key=b"k", partition=0, headers=None):
    """An invented record of the input topic."""
    return (key, brute.frame(101, txn_id), "transaction-topic", partition, offset, START + dt.timedelta(seconds=seconds), 0, headers)


def test_gaps_cross_blocks_of_offsets(spark):
    offsets = [0, 2, 3, 32_767, 32_768, 32_769, 32_771, 200_000, 200_000]
    records = spark.createDataFrame([made_up_record(o) for o in offsets] + [made_up_record(7, partition=1)], TOPIC_RECORD_SCHEMA)
    found = sorted((r["first_missing"], r["last_missing"], r["missing"]) for r in gaps.offset_gaps(records).collect())
    assert found == [(1, 1, 1), (4, 32_766, 32_763), (32_770, 32_770, 1), (32_772, 199_999, 167_228)]
    assert gaps.offset_gaps(records.limit(0)).count() == 0


def bursts(sent):
    """{(txn_id, first): (last, records, marked)} of (txn_id, time, marked) rows."""
    by_id, found = defaultdict(list), {}
    for txn_id, ts, marked in sent:
        by_id[txn_id].append((ts, marked))
    for txn_id, times in by_id.items():
        runs = []
        for ts, marked in sorted(times):
            if not runs or ts - runs[-1][-1][0] >= dt.timedelta(minutes=10):
                runs.append([])
            runs[-1].append((ts, marked))
        found |= {(txn_id, run[0][0]): (run[-1][0], len(run), sum(m for _, m in run)) for run in runs if len(run) > 1}
    return found


def found_bursts(df):
    return {k: (r["last_ts"], r["records"], r["marked_retries"]) for k, r in collect(df, ["txn_id", "first_ts"]).items()}


def test_bursts_end_after_ten_minutes(spark):
    retry = [("retry", b"1")]
    times = [("a", 0), ("a", 599), ("a", 1198), ("a", 1798), ("a", 1799), ("b", 0), ("b", 600), ("", 5), ("", 5), ("A", 1)]
    rows = [made_up_record(i, s, t, headers=retry if i % 2 else None) for i, (t, s) in enumerate(times)]
    got = found_bursts(activity.retry_bursts(spark.createDataFrame(rows + rows, TOPIC_RECORD_SCHEMA)))
    assert got == bursts([(t, START + dt.timedelta(seconds=s), i % 2) for i, (t, s) in enumerate(times)])
    assert len(got) == 3


def test_retry_bursts(spark, tables):
    records, decoded = brute.distinct(brute.load(tables, "txn_records")), brute.txns(tables)
    sent = [
        (t["txn_id"], t["ts"], any(h["key"] == "retry" for h in records[pos]["headers"] or []))
        for pos, t in decoded.items() if t["decode_error"] is None
    ]
    assert found_bursts(batch.retry_bursts(spark, tables)) == bursts(sent)


def test_hourly_hot_keys(spark, tables):
    days = defaultdict(Counter)
    for r in brute.distinct(brute.load(tables, "txn_records")).values():
        days[r["timestamp"].date()][r["key"]] += 1
    got = {k: r["records_est"] for k, r in collect(batch.hourly_hot_keys(spark, tables), ["day", "key"]).items()}
    for day, keys in days.items():
        for key, n in keys.items():
            if key is not None and n >= 0.01 * keys.total():
                assert got[day, key] == pytest.approx(n, rel=0.05)
    assert all(key is not None and days[day][key] >= 0.009 * days[day].total() for day, key in got)


def test_summaries_are_limited_and_add_up(spark):
    # 9,000 keys once each, one heavy key, in two hours on both sides of midnight.
    rows = [made_up_record(i, 600 * (i % 2), key=b"%d" % i) for i in range(9000)]
    rows += [made_up_record(9000 + i, 600 * (i % 3 > 0), key=b"hot") for i in range(3000)]
    summaries = activity.hourly_key_summaries(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).cache()
    assert sorted((r["hour"].hour, r["records"], len(r["keys"])) for r in summaries.collect()) == [(0, 6500, 1), (23, 5500, 1)]
    twice = activity.heaviest_keys_by_day(summaries.union(summaries)).collect()
    assert sorted(r["records_est"] for r in twice) == [2000, 4000]


def late(decoded, commits):
    """Positions of readable transactions without an answer after ten minutes."""
    by_partition = defaultdict(list)
    for partition, offset, at in commits:
        by_partition[partition].append((offset, at))
    limit = dt.timedelta(minutes=10)
    return {
        (p, o) for (p, o), ts in decoded.items()
        if not any(offset > o and at <= ts + limit for offset, at in by_partition[p])
    }


def test_unanswered_transactions(spark, tables):
    decoded = {pos: t for pos, t in brute.txns(tables).items() if t["decode_error"] is None}
    commits = [
        (c["partition"], c["committed_offset"], c["committed_at"]) for c in brute.load(tables, "group_offsets")
        if c["group_id"] == "txn-router" and c["topic"] == "transaction-topic"
    ]
    got = collect(streams.unanswered_transactions_stream(spark, tables), ["src_partition", "src_offset"])
    assert set(got) == late({pos: t["ts"] for pos, t in decoded.items()}, commits)
    assert all((g["key"], g["txn_id"], g["ts"]) == (decoded[p]["key"], decoded[p]["txn_id"], decoded[p]["ts"]) for p, g in got.items())


def test_each_unanswered_transaction_is_appended_once(spark, tmp_path):
    root = str(tmp_path)
    landed = [(0, o, "k", str(o), START + dt.timedelta(minutes=o)) for o in range(40)]
    commits = [(1, "g", "t", 0, 10, START + dt.timedelta(minutes=12)), (2, "g", "t", 0, 5, START + dt.timedelta(minutes=15))]
    spark.createDataFrame(landed, answers.TRANSACTION_SCHEMA).write.parquet(f"{root}/transactions")
    spark.createDataFrame(commits, answers.COMMIT_SCHEMA).write.parquet(f"{root}/commits")
    offsets = lambda df: sorted(r["src_offset"] for r in df.collect())
    early = answers.append_unanswered(spark, root, until=START + dt.timedelta(minutes=30))
    assert offsets(early) == [0, 1, *range(10, 21)]
    for _ in range(2):
        assert offsets(answers.append_unanswered(spark, root)) == [0, 1, *range(10, 40)]
