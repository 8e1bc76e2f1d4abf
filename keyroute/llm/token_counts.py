"""Token counts of texts, kept in a cache so that no content is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.llm.tables import map_batches, without
from keyroute.llm.tokenizer import load_tokenizer
from keyroute.llm.words import smaller_batches

CACHE_SCHEMA = "content BINARY, tokenizer STRING, n_tokens BIGINT"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer's file: another version never meets this one's counts."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _plain(text: Column) -> Column:
    """Text with each run of white space as one blank, which leaves its tokens as they are; null as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The counts stored so far; none if nothing has been written yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text without any that the tokenizer would add.

    ``tokenizer`` is the path, on every machine, of a ``.json`` file whose
    tokenizer drops white space. ``cache`` is a shared folder of counts by
    digest of content and tokenizer version: only contents it lacks are
    encoded, each once, and their counts are appended. Jobs that run at the
    same time may store a count twice, which does no harm.

    Null and empty texts have no tokens, repeated texts the same count. An
    input column ``n_tokens`` is replaced.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer)
    plain = _plain(F.col(text))
    digest = F.unhex(F.sha2(plain, 256))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, "plain"):
            _, ends = load_tokenizer(tokenizer).encode(batch.column("plain"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([version] * len(batch)), pa.array(np.diff(ends), pa.int64())],
                ["content", "tokenizer", "n_tokens"],
            )

    known = read_cache(spark, cache).where(F.col("tokenizer") == version)
    contents = documents.select(digest.alias("content"), plain.alias("plain")).groupBy("content").agg(F.first("plain").alias("plain"))
    # An anti-join would be moved below the grouping, and send every copy of a frequent text to one task.
    met = contents.join(known.select("content", F.lit(True).alias("is_known")), "content", "left")
    missing = met.where("is_known IS NULL").drop("is_known")
    map_batches(missing, count, CACHE_SCHEMA).write.mode("append").parquet(cache)

    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    kept = without(documents, "n_tokens").columns
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), digest.alias("content"))
    return rows.join(counts, "content", "left").select("row.*", "n_tokens")
