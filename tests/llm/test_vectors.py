"""Searches among vectors, compared with plain Python on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyroute.llm import hard_negatives, neighbours, vectors

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, rank STRING"


def made_up(count, size=8, seed=3):
    """Clustered vectors of several lengths, with copies, odd components and missing values."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    rows = [(centres[i % 6] * rng.choice([0.2, 1, 3]) + rng.normal(size=size) * rng.choice([0.1, 1])).astype(np.float32) for i in range(count)]
    for i in range(0, count // 4):
        rows[i * 3] = rows[0]
    rows = [(i, [float(x) for x in v], int(rng.integers(4)), "clash") for i, v in enumerate(rows)]
    random.Random(seed).shuffle(rows)
    odd = [None, [], [0.0] * size, [math.nan] + [1.0] * (size - 1), [math.inf] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [1.0] * (size - 1)]
    rows += [(count + 100 * i, v, 1, None) for i, v in enumerate(odd)]
    return rows + [(count + 1, [1.0] * size, None, None), (None, [1.0] * size, 1, None)]


def complete(rows, size=8):
    """The rows with an id and a whole vector."""
    return [r for r in rows if r[0] is not None and r[1] is not None and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(vectors, "ROWS_AT_ONCE", 150)
    monkeypatch.setattr(vectors, "QUERIES_AT_ONCE", 9)


def test_hard_negatives_match_all_pairs(spark, small_groups):
    rows = made_up(600)
    whole = {i: (np.floor(256 * np.array(v, np.float64)), label) for i, v, label, _ in complete(rows) if label is not None}
    expected = set()
    for anchor in (i for i in whole if i % 20 == 0):
        scores = sorted(((-int(v @ whole[anchor][0]), i) for i, (v, _) in whole.items() if i != anchor))
        own = [(s, i) for s, i in scores if whole[i][1] == whole[anchor][1]][:5]
        for positive, positive_id in own:
            fits = [(s, i) for s, i in scores if whole[i][1] != whole[anchor][1] and 30 * -positive <= 100 * -s <= 90 * -positive]
            expected |= {(anchor, positive_id, n + 1, i, -positive, -s) for n, (s, i) in enumerate(fits[:10])}
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("row_id") % 20 == 0).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 500


def test_ranges_hold_every_row_in_the_window():
    rng = np.random.default_rng(5)
    rows, anchors = rng.normal(size=(300, 5)) * rng.choice([0.5, 2], (300, 1)), rng.normal(size=(40, 5))
    rows[:3], anchors[0] = 0, 0
    length = lambda m: np.sqrt((m * m).sum(axis=1))
    bucket = hard_negatives.Bucket(rows, length(rows))
    products = anchors @ rows.T
    pruned = 0
    for least, most in ((3.0, np.inf), (-np.inf, -2.0), (0.0, 0.0), (1.0, 1.5), (-np.inf, np.inf)):
        found = bucket.candidates(anchors, length(anchors), np.full(40, least), np.full(40, most))
        assert found[(products >= least) & (products <= most)].all()
        pruned += (~found).sum()
    assert pruned > 1000


def test_neighbours_are_exact_products_and_rarely_missed(spark, small_groups):
    rows = made_up(3000)
    usable = {i: np.array(v, np.float64) for i, v, *_ in complete(rows) if any(v)}
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("row_id") % 20 == 0, most=10, sample=1500).collect()
    lists = {}
    for row in got:
        lists.setdefault(row["query_id"], []).append((row["rank"], -row["score"], row["row_id"]))
    assert set(lists) == {i for i in usable if i % 20 == 0}
    hits = 0
    for query, found in lists.items():
        products = {i: float((usable[query] * v).sum()) for i, v in usable.items() if i != query}
        assert sorted(found) == [(n + 1, *pair) for n, pair in enumerate(sorted(pair for _, *pair in found))] and len(found) == 10
        assert all(-score == pytest.approx(products[i], rel=1e-12) for _, score, i in found)
        tenth = sorted(products.values())[-10]
        hits += sum(-score >= tenth - 1e-9 for _, score, _ in found)
    assert hits >= 0.9 * 10 * len(lists)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (0, [1.0, 0.0], 1, ""), (1, [1.0, 1.0], 2, ""), (2, [1.0, 1.0], 1, "")], SCHEMA)
    found = neighbours.nearest_neighbours(few, F.col("row_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert [tuple(r) for r in hard_negatives.mine_hard_negatives(few, F.col("row_id") == 0, most=100).collect()] == [(0, 2, 1, 1, 65536, 65536)]
    none = few.where("vec_id > 5")
    assert neighbours.nearest_neighbours(none, F.col("row_id") == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(none, F.col("row_id") == 0).count() == 0
