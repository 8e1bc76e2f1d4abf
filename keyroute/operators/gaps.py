"""Offsets missing from stored topics."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyroute.sources.topics import offset_blocks

_BLOCK = 1 << 15
_BLOCK_GAPS = "topic STRING, partition INT, least BIGINT, greatest BIGINT, gaps ARRAY<STRUCT<first: BIGINT, last: BIGINT>>"


def offset_gaps(records: DataFrame) -> DataFrame:
    """The longest unbroken ranges of offsets that a topic partition lacks between its first and last record.

    ``records`` may hold several topics, and copies. Offsets are gathered as
    bitmaps, so neither records nor their positions are shuffled; what lies
    between two blocks follows from their ends, one row per block. Records
    without a partition or offset are ignored.
    """

    def gaps_within(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The least and greatest offset of each block's bitmap, and the ranges missing between them."""
        import numpy as np

        for frame in blocks:
            rows = []
            for topic, partition, block, present in zip(frame["topic"], frame["partition"], frame["block"], frame["present"]):
                bits = np.flatnonzero(np.unpackbits(np.frombuffer(present, np.uint8), bitorder="little"))
                # Offsets from 1 on fill blocks 1, 2 and so on; offset 0 has block 0 to itself.
                offsets = bits + (block - 1) * _BLOCK + 1 if block > 0 else bits
                jumps = np.flatnonzero(np.diff(offsets) > 1)
                gaps = [{"first": a + 1, "last": b - 1} for a, b in zip(offsets[jumps].tolist(), offsets[jumps + 1].tolist())]
                rows.append((topic, partition, int(offsets[0]), int(offsets[-1]), gaps))
            yield pd.DataFrame(rows, columns=["topic", "partition", "least", "greatest", "gaps"])

    found = offset_blocks(records, ("topic", "partition")).mapInPandas(gaps_within, _BLOCK_GAPS)
    before = F.lag("greatest").over(Window.partitionBy("topic", "partition").orderBy("least"))
    found = found.withColumn("before", before)
    between = F.struct((F.col("before") + 1).alias("first"), (F.col("least") - 1).alias("last"))
    joined = F.when(F.col("before") + 1 < F.col("least"), F.array_append("gaps", between)).otherwise(F.col("gaps"))
    missing = found.select("topic", F.col("partition").alias("src_partition"), F.explode(joined).alias("gap"))
    return missing.select(
        "topic", "src_partition", F.col("gap.first").alias("first_missing"), F.col("gap.last").alias("last_missing"),
        (F.col("gap.last") - F.col("gap.first") + 1).alias("missing"),
    )
