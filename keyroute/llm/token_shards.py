"""Files of token ids, compressed by a grammar that keeps every document in reach.

Token sequences repeat themselves. Each shard of ids gets a grammar by
Re-Pair: pairs of neighbouring symbols that occur often become one new symbol,
again and again. Rules are stored with the number of ids they expand to, so a
reader finds any document, or any stretch of one, without expanding the rest.

A corpus is a folder with two Parquet tables. ``shards`` has one row for each
shard: its number ``part``, ``shard`` in corpus order, ``doc_ids``, ``begins``
(where each document begins in ``symbols``, and the end), ``base`` (the first
symbol that stands for a rule), and, as little-endian unsigned 32-bit integers,
``symbols`` and the rules' ``left``, ``right`` and ``lengths``. ``index`` has
the number of ids before each shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyroute.llm.tables import map_batches, shuffle_partitions
from keyroute.llm.tokenizer import load_tokenizer
from keyroute.llm.words import smaller_batches

SHARD_SCHEMA = (
    "part INT, shard INT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, begins ARRAY<INT>, base INT, "
    "symbols BINARY, left BINARY, right BINARY, lengths BINARY"
)
DOCUMENT_SCHEMA = "part INT, shard INT, doc_id BIGINT, start_in_shard BIGINT, n_tokens BIGINT, ids BINARY"


def compress(ids: np.ndarray, begins: np.ndarray, base: int, least: int = 16, gain: float = 0.03) -> dict[str, np.ndarray]:
    """A grammar for the ids of documents that begin at ``begins``, whose last entry is the end.

    Each round replaces all pairs that occur at least ``least`` times, from
    the left, never across documents. It ends when a round shortens the
    sequence by less than the share ``gain``.
    """
    symbols, first = ids.astype(np.int64), np.zeros(len(ids) + 1, bool)
    first[begins] = True
    left, right, lengths = (np.zeros(0, np.int64) for _ in range(3))
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        pairs[first[1:-1]] = -1
        found, counts = np.unique(pairs, return_counts=True)
        found = found[(counts >= least) & (found >= 0)]
        if not len(found):
            break
        # Few other pairs share a flag with those found, so that only these are looked up.
        flags = np.zeros(1 << 20, bool)
        flags[_flag(found)] = True
        at = np.flatnonzero(flags[_flag(pairs)])
        rule = np.minimum(np.searchsorted(found, pairs[at]), len(found) - 1)
        same = found[rule] == pairs[at]
        at, rule = at[same], rule[same]
        # Of pairs that overlap in a row, every other one is replaced.
        opens = np.diff(at, prepend=-2) > 1
        order = np.arange(len(at))
        chosen = (order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0
        at = at[chosen]
        symbols[at] = base + len(left) + rule[chosen]
        a, b = found >> 32, found & 0xFFFFFFFF
        size = np.append(lengths, 1)  # the last for ids
        size = size[np.where(a < base, -1, a - base)] + size[np.where(b < base, -1, b - base)]
        lengths = np.concatenate([lengths, size])
        left, right = np.concatenate([left, a]), np.concatenate([right, b])
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, first = symbols[stay], first[np.append(stay, True)]
        if len(at) < gain * len(stay):
            break
    return {"symbols": symbols, "begins": _document_begins(first, begins), "left": left, "right": right, "lengths": lengths}


def _flag(pairs: np.ndarray) -> np.ndarray:
    """One of 1 << 20 flags for each pair."""
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def _document_begins(first: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The flags' places, once more for each document without ids."""
    return np.flatnonzero(first)[np.unique(begins, return_inverse=True)[1]]


def expand(symbols: np.ndarray, base: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (rules := np.flatnonzero(symbols >= base)).size:
        number = symbols[rules] - base
        symbols = np.repeat(symbols, 1 + (symbols >= base))
        at = rules + np.arange(len(rules))
        symbols[at], symbols[at + 1] = left[number], right[number]
    return symbols


def document_ids(shard: dict, number: int) -> np.ndarray:
    """The ids of one document of a shard's row, by its place in the shard; the others stay compressed."""
    part = {name: np.frombuffer(shard[name], "<u4").astype(np.int64) for name in ("symbols", "left", "right")}
    begin, end = shard["begins"][number : number + 2]
    return expand(part["symbols"][begin:end], shard["base"], part["left"], part["right"])


def write_shards(
    documents: DataFrame, tokenizer: str, folder: str, end_id: int, text: str = "text", ids_per_shard: int = 1 << 20
) -> None:
    """Encode every whole text, close it with ``end_id`` and write all ids in ascending ``doc_id`` order.

    ``tokenizer`` is the path, on every machine, of a ``.json`` file whose
    tokenizer drops white space. ``folder`` must not hold a corpus yet. Null
    texts count as empty: only the end id. Null ids come first; documents with
    the same id are ordered by their text, and all are kept.
    """
    spark = documents.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, part, shard = load_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            begins = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            made = compress(ids, begins, max(library.size, end_id + 1))
            binary = {name: [made[name].astype("<u4").tobytes()] for name in ("symbols", "left", "right", "lengths")}
            row = {"part": [part], "shard": [shard], "n_ids": [len(ids)], "doc_ids": [doc_ids], "begins": [made["begins"]]}
            row |= {"base": [max(library.size, end_id + 1)]} | binary
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(row.values(), kinds)], list(row))

        for batch in smaller_batches(batches, "text"):
            ids, ends = library.encode(batch.column("text"))
            for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), ends.tolist(), ends[1:].tolist()):
                doc_ids.append(doc_id)
                parts.append(np.append(ids[begin:end], end_id))
                size += end - begin + 1
                if size >= ids_per_shard:
                    yield packed()
                    doc_ids, parts, size, shard = [], [], 0, shard + 1
        if parts:
            yield packed()

    ordered = (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(ordered, pack, SHARD_SCHEMA).write.option("compression", "zstd").parquet(os.path.join(folder, "shards"))
    # One row for each million ids: few enough to add up in one task.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(os.path.join(folder, "shards")).select(
        "part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id")
    ).write.parquet(os.path.join(folder, "index"))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id last.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = batch.slice(row, 1).to_pydict()
                symbols, left, right, lengths = (
                    np.frombuffer(shard[name][0], "<u4").astype(np.int64) for name in ("symbols", "left", "right", "lengths")
                )
                base, begins, doc_ids = shard["base"][0], np.array(shard["begins"][0]), shard["doc_ids"][0]
                sizes = np.ones(len(symbols), np.int64)
                sizes[symbols >= base] = lengths[symbols[symbols >= base] - base]
                ends = np.concatenate([[0], np.cumsum(sizes)])[begins]
                ids = expand(symbols, base, left, right).astype("<u4")
                count = len(doc_ids)
                data = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard["part"] * count, pa.int32()), pa.array(shard["shard"] * count, pa.int32()),
                        pa.array(doc_ids, pa.int64()), pa.array(ends[:-1]), pa.array(np.diff(ends)), data,
                    ],
                    ["part", "shard", "doc_id", "start_in_shard", "n_tokens", "ids"],
                )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(os.path.join(folder, "shards"))
    index = spark.read.schema("part INT, shard INT, first_id BIGINT").parquet(os.path.join(folder, "index"))
    return map_batches(shards, unpack, DOCUMENT_SCHEMA).join(index, ["part", "shard"]).select(
        "doc_id", (F.col("first_id") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"
    )
