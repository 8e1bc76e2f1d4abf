"""Searches of a set of query vectors against all rows, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyroute.llm.tables import ship_package

# Most rows and queries that meet in one group, on average.
ROWS_AT_ONCE = 1 << 14
QUERIES_AT_ONCE = 1 << 11

_PAIRS_AT_ONCE = 1 << 16


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def of_common_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has as many components as most have; the larger number if two are as common."""
    lengths = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size(vector) == (lengths["n"] if lengths else 0))


def matrix(column: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A column of equally long lists of numbers as the rows of a matrix."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(values), -1 if len(values) else 0)


def meet(
    rows: DataFrame, queries: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str, within: str | None = None
) -> DataFrame:
    """Apply ``function`` to groups of rows and queries, so that every query meets every row once.

    With ``within``, a column of both that numbers a bounded set of parts, they
    meet only within a part. Both tables are stored ones. However many of them
    one part holds, they are dealt into groups of about ``ROWS_AT_ONCE`` rows
    and ``QUERIES_AT_ONCE`` queries.
    """
    ship_package(rows.sparkSession)
    part = F.col(within) if within else F.lit(0)

    def groups(df: DataFrame, most: int) -> Column:
        """The number of groups that each part's rows are dealt into; one row per part comes to the driver."""
        counts = df.groupBy(part.alias("part")).count().collect()
        pairs = [F.lit(n) for row in counts for n in (row["part"], -(-row["count"] // most))]
        return F.coalesce(F.element_at(F.create_map(*pairs), part), F.lit(0)) if pairs else F.lit(0)

    row_groups, query_groups = groups(rows, ROWS_AT_ONCE), groups(queries, QUERIES_AT_ONCE)

    def dealt(df: DataFrame, own: Column, other: Column, names: tuple[str, str]) -> DataFrame:
        # The numbers of stored rows stay the same when a task runs again.
        share = F.pmod(F.xxhash64(F.monotonically_increasing_id()), own).alias(names[0])
        all_others = F.when(other > 0, F.sequence(F.lit(0).cast("bigint"), other.cast("bigint") - 1))
        # Dealt out before they are repeated: copies of a row stay in its group.
        return df.select("*", part.alias("__part"), share).select("*", F.explode(all_others).alias(names[1]))

    keys = ("__part", "__row_group", "__query_group")
    left = dealt(rows, row_groups, query_groups, ("__row_group", "__query_group"))
    right = dealt(queries, query_groups, row_groups, ("__query_group", "__row_group"))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(function, schema)


def exact_products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The inner products of the rows ``i`` of one matrix with the rows ``j`` of another.

    Equal vectors give exactly equal products, which those of a matrix
    multiplication needn't be.
    """
    found = [
        (left[i[a : a + _PAIRS_AT_ONCE]] * right[j[a : a + _PAIRS_AT_ONCE]]).sum(axis=1) for a in range(0, len(i), _PAIRS_AT_ONCE)
    ]
    return np.concatenate([np.zeros(0), *found])


def first_of_each(of: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the ``most`` best of their query: larger scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, of))
    sorted_of = of[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_of, sorted_of) < most]


def ranked(found: DataFrame, query: Sequence[str], score: str, row: str, most: int) -> DataFrame:
    """Of each query's best rows from several groups, the ``most`` best of all, with their ``rank`` from 1."""
    order = Window.partitionBy(*query).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
