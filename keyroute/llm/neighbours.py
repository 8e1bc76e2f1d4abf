"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into parts of about equal size, so that
most neighbours stay together. A small network then learns to tell a vector's
part, and deals all rows to parts. A query goes to its most probable parts,
whose rows are compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.llm.tables import map_batches, stored
from keyroute.llm.vectors import exact_products, finite, first_of_each, matrix, meet, of_common_length, ranked

# Sampled vectors for a part, most parts, neighbours in the graph, and hidden units of the network.
_SAMPLE_PER_PART = 128
_PARTS = 64
_GRAPH_NEIGHBOURS = 10
_HIDDEN = 128

_QUERIES_AT_ONCE = 256


def best_products(queries: np.ndarray, rows: np.ndarray, most: int, own: np.ndarray | None = None) -> np.ndarray:
    """The numbers of the ``most`` rows with the largest inner product with each query, but for its ``own`` row."""
    found = []
    for a in range(0, len(queries), 512):
        products = queries[a : a + 512] @ rows.T
        if own is not None:
            products[np.arange(len(products)), own[a : a + 512]] = -np.inf
        found.append(np.argpartition(-products, most - 1, axis=1)[:, :most])
    return np.concatenate(found)


def halved(vectors: np.ndarray, parts: int) -> np.ndarray:
    """``parts`` equal parts, a power of two, by halving at the median of the widest direction again and again."""
    part, count = np.zeros(len(vectors), np.int64), 1
    while count < parts:
        for p in range(count):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(axis=0)
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(centred @ widest)[len(own) // 2 :]]] = p + count
        count *= 2
    return part


def balanced_cut(graph: np.ndarray, part: np.ndarray, parts: int, rounds: int = 20, slack: float = 1.1) -> np.ndarray:
    """Move nodes to where most of their neighbours are, largest gains first, while no part exceeds its share by ``slack``."""
    count, part = len(graph), part.copy()
    room = int(np.ceil(slack * count / parts))
    node, other = np.repeat(np.arange(count), graph.shape[1]), graph.ravel()
    node, other = np.concatenate([node, other]), np.concatenate([other, node])
    random = np.random.default_rng(0)
    for turn in range(rounds):
        ties = np.bincount(node * parts + part[other], minlength=count * parts).reshape(count, parts)
        wanted = ties.argmax(axis=1)
        gain = ties[np.arange(count), wanted] - ties[np.arange(count), part]
        # Every other turn moves only half of them, so that neighbours don't change places for ever.
        moving = np.flatnonzero((gain > 0) & (random.random(count) < (1, 0.5)[turn % 2]))
        moving = moving[np.lexsort((-gain[moving], wanted[moving]))]
        target = wanted[moving]
        free = room - np.bincount(part, minlength=parts)
        moving = moving[np.arange(len(target)) - np.searchsorted(target, target) < free[target]]
        part[moving] = wanted[moving]
    return part


@dataclass
class Router:
    """Deals vectors to parts, and queries to the parts that probably hold their neighbours."""

    weights: list[np.ndarray]
    scale: float
    # Queries go to their most probable parts until these add up to this much.
    enough: float = 1.0

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum(vectors / self.scale @ self.weights[0] + self.weights[1], 0)
        return _softmax(hidden @ self.weights[2] + self.weights[3])

    def before(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector and part, the chances of all more probable parts together."""
        chances = self.chances(vectors)
        order = np.argsort(-chances, axis=1, kind="stable")
        in_order = np.take_along_axis(chances, order, axis=1)
        before = np.empty_like(chances)
        np.put_along_axis(before, order, np.cumsum(in_order, axis=1) - in_order, axis=1)
        return before


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _train(vectors: np.ndarray, shares: np.ndarray, scale: float, epochs: int = 30, rate: float = 3e-3) -> Router:
    """A network with one hidden layer that predicts in which parts a vector's neighbours are, trained with Adam."""
    random = np.random.default_rng(0)
    size, parts = vectors.shape[1], shares.shape[1]
    weights = [
        random.normal(size=(size, _HIDDEN)) * np.sqrt(2 / size), np.zeros(_HIDDEN),
        random.normal(size=(_HIDDEN, parts)) / np.sqrt(_HIDDEN), np.zeros(parts),
    ]
    means, squares, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for epoch in range(epochs):
        order = random.permutation(len(vectors))
        for a in range(0, len(order), 256):
            x, y = vectors[order[a : a + 256]] / scale, shares[order[a : a + 256]]
            hidden = np.maximum(x @ weights[0] + weights[1], 0)
            error = (_softmax(hidden @ weights[2] + weights[3]) - y) / len(x)
            back = (error @ weights[2].T) * (hidden > 0)
            step += 1
            for k, slope in enumerate((x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                change = means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
                weights[k] -= rate * (1 - epoch / epochs) * change
    return Router(weights, scale)


def fit_router(sample: np.ndarray, most: int, recall: float) -> Router:
    """Learn parts from a sample, and how many of them a query needs so that ``recall`` of its neighbours are found.

    A fifth of the sample is held out to measure that.
    """
    held, seen = sample[: len(sample) // 5], sample[len(sample) // 5 :]
    parts = 1 << max(0, min(_PARTS, len(sample) // _SAMPLE_PER_PART).bit_length() - 1)
    scale = max(float(np.sqrt((seen**2).mean())) if len(seen) else 1.0, 1e-300)
    if parts == 1:
        size = sample.shape[1]
        return Router([np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], scale)
    graph = best_products(seen, seen, _GRAPH_NEIGHBOURS, np.arange(len(seen)))
    part = balanced_cut(graph, halved(seen, parts), parts)
    near = np.column_stack([graph, np.arange(len(seen))])
    shares = np.zeros((len(seen), parts))
    np.add.at(shares, (np.arange(len(seen))[:, None], part[near]), 1 / near.shape[1])
    router = _train(seen, shares, scale)

    dealt = router.chances(seen).argmax(axis=1)
    wanted = best_products(held, seen, min(most, len(seen)))
    needed = np.sort(np.take_along_axis(router.before(held), dealt[wanted], axis=1), axis=None)
    router.enough = float(needed[int(np.ceil(recall * len(needed))) - 1])
    return router


def nearest_neighbours(
    rows: DataFrame, is_query: Column, most: int = 20, id: str = "vec_id", vector: str = "embedding",
    recall: float = 0.96, sample: int = _PARTS * _SAMPLE_PER_PART,
) -> DataFrame:
    """For each query among the rows, the ``most`` other rows with the largest inner products that its parts hold.

    ``is_query`` is a condition on ``row_id``. The parts are learned from
    ``sample`` rows, which come to the driver; all rows are searched. Queries are
    sent to as many parts as held-out vectors of the sample need to find
    ``recall`` of their neighbours, and to more until they have met enough rows
    for a full list.

    Ties go to the smaller id. Vectors that are missing, zero, not finite in
    every component, or of another length than most, take no part, nor do rows
    without id. Rows that repeat an id are one query, never neighbours of
    each other, and each a possible neighbour of others. Returns ``query_id``,
    ``rank`` from 1, ``row_id`` and ``score``, computed in double precision.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    complete = rows.where(F.col(id).isNotNull() & finite(F.col(vector)) & F.exists(F.col(vector), lambda x: x != 0))
    usable = of_common_length(complete, vector).select(F.col(id).cast("bigint").alias("row_id"), values.alias("row_vector"))
    usable = stored(usable, "vectors")

    # About twice as many rows as wanted, so that only these have to be sorted.
    drawn = F.xxhash64("row_id", "row_vector")
    share = min(1.0, 2 * sample / max(1, usable.count()))
    chosen = usable.where(F.pmod(drawn, F.lit(1 << 40)) < int(share * (1 << 40))).orderBy(drawn, "row_id").limit(sample).toArrow()
    if not len(chosen):
        return rows.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, row_id BIGINT, score DOUBLE")
    router = fit_router(matrix(chosen.column("row_vector")), most, recall)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.chances(matrix(pa.chunked_array([batch.column("row_vector")]))).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], [*batch.schema.names, "part"])

    dealt = stored(map_batches(usable, deal, "row_id BIGINT, row_vector ARRAY<DOUBLE>, part INT"), "parts")
    sizes = np.zeros(router.weights[3].shape, np.int64)
    for row in dealt.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = router.before(matrix(pa.chunked_array([batch.column("query_vector")])))
            order = np.argsort(before, axis=1, kind="stable")
            met = np.cumsum(sizes[order], axis=1) - sizes[order]
            # One row more than asked for, as a query may meet itself.
            wanted = (np.take_along_axis(before, order, axis=1) <= router.enough) | (met <= most)
            of, place = np.nonzero(wanted & (sizes[order] > 0))
            yield pa.RecordBatch.from_arrays(
                [*[column.take(pa.array(of)) for column in batch.columns], pa.array(order[of, place].astype(np.int32))],
                [*batch.schema.names, "part"],
            )

    queries = usable.where(is_query).dropDuplicates(["row_id"]).withColumnsRenamed({"row_id": "query_id", "row_vector": "query_vector"})
    asked = stored(map_batches(queries, ask, "query_id BIGINT, query_vector ARRAY<DOUBLE>, part INT"), "queries")

    def compare(group: pa.Table, asking: pa.Table) -> pa.Table:
        ids, vectors = group.column("row_id").to_numpy(), matrix(group.column("row_vector"))
        query_ids, query_vectors = asking.column("query_id").to_numpy(), matrix(asking.column("query_vector"))
        longest = np.sqrt((vectors**2).sum(axis=1)).max(initial=0)
        found = []
        for a in range(0, len(query_ids), _QUERIES_AT_ONCE):
            own_ids, own = query_ids[a : a + _QUERIES_AT_ONCE], query_vectors[a : a + _QUERIES_AT_ONCE]
            products = own @ vectors.T
            products[own_ids[:, None] == ids] = -np.inf
            last = np.partition(products, -min(most, len(ids)), axis=1)[:, -min(most, len(ids))]
            # Products of a matrix multiplication may be off by a rounding error.
            doubt = 1e-14 * own.shape[1] * longest * np.sqrt((own**2).sum(axis=1))
            query, row = np.nonzero((products >= (last - doubt)[:, None]) & (products > -np.inf))
            scores = exact_products(own, vectors, query, row)
            kept = first_of_each(query, scores, ids[row], most)
            found.append(pa.table({"query_id": own_ids[query[kept]], "row_id": ids[row[kept]], "score": scores[kept]}))
        schema = pa.schema([("query_id", pa.int64()), ("row_id", pa.int64()), ("score", pa.float64())])
        return pa.concat_tables([schema.empty_table(), *found])

    met = meet(dealt, asked, compare, "query_id BIGINT, row_id BIGINT, score DOUBLE", within="part")
    return ranked(met, ["query_id"], "score", "row_id", most).select("query_id", "rank", "row_id", "score")
