"""One small table of counters for all tasks of a job.

Every 64-bit value falls on one of a fixed number of slots. The table takes
8 MB whatever the input, so tasks can add theirs up and get the sum back. Values
that share a slot share its count, which is then too high, never too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyroute.llm.tables import map_batches
from keyroute.llm.words import hash_words, mix

_SLOT_BITS = 20

# Tasks add up one slice each, so that only the sum reaches the driver.
_SLICES = 64


def slots(values: np.ndarray) -> np.ndarray:
    """The slot of each value."""
    return (mix(values) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def packed(column: pa.Array) -> np.ndarray:
    """The 64-bit values in a column of packed hashes, of ids, or of the words of texts."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return hash_words(column)[0]
    if pa.types.is_integer(column.type):
        return column.drop_null().to_numpy().view(np.uint64)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def shared_table(rows: DataFrame) -> np.ndarray:
    """How many of the values in the only column of ``rows`` fall on each slot of one table for all tasks."""
    schema = "slice INT, counts BINARY"

    def sliced(table: np.ndarray) -> pa.RecordBatch:
        parts = [part.tobytes() for part in np.split(table, _SLICES)]
        return pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts)], ["slice", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            table += np.bincount(slots(packed(batch.column(0))), minlength=1 << _SLOT_BITS)
        if table.any():
            yield sliced(table)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        numbers = pa.array(list(sums), pa.int32())
        yield pa.RecordBatch.from_arrays([numbers, pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "counts"])

    table = np.zeros((_SLICES, (1 << _SLOT_BITS) // _SLICES), np.int64)
    for number, counts in map_batches(map_batches(rows, count, schema).repartition("slice"), add, schema).toLocalIterator():
        table[number] = np.frombuffer(counts, np.int64)
    return table.ravel()
