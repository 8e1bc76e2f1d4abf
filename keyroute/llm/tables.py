"""Intermediate tables in the shared folder, and Python functions over batches of rows."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import keyroute
from keyroute.session import new_run_dir, scoped_conf


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as Parquet under the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation, and
    the planner knows the table's true size when it chooses a join.
    """
    path = os.path.join(new_run_dir(rows.sparkSession, "llm"), name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replaced(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Like ``stored``, in place of the table that the same run wrote before under this ``name`` of its own ``folder``.

    What was shuffled on the way is removed from disk at once.
    """
    path, spark = os.path.join(folder, name), rows.sparkSession
    with scoped_conf(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def without(rows: DataFrame, *names: str) -> DataFrame:
    """``rows`` without columns called ``names``, which a result is about to add."""
    taken = {name.lower() for name in names}
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in taken])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Give this package to the executors' Python, where it may not be installed."""
    _ship_package(spark.sparkContext.applicationId)


@cache
def _ship_package(application: str) -> None:
    root = Path(keyroute.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="keyroute-"), "keyroute.zip")
    with ZipFile(archive, "w") as packed:
        for module in sorted(root.rglob("*.py")):
            packed.write(module, module.relative_to(root.parent))
    SparkSession.active().sparkContext.addPyFile(archive)


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``rows.mapInArrow`` for functions that use this package."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)
