"""Locating and reading tables of Parquet files."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``name.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` for streams, whether it is one file or a folder of part files.

    A stream refuses the plain path of a file, so this is a pattern that matches the one name.
    """
    return os.path.join(tables_dir, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that jobs have appended to ``folder`` so far; none before the first write."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
