"""Prepare a corpus for training: reject poor documents, drop near-duplicates, mix the sources, encode.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the other tables. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.llm import byte_bpe, near_duplicates, quality_rules, source_mixing
from keyroute.llm.queries import tokenizer_file
from keyroute.llm.tables import stored
from keyroute.sources.tables import read_table


_JUDGED_BY = ("doc_id", "text", "lang", "source")


def kept_by(judge: Callable[[DataFrame], DataFrame], documents: DataFrame) -> DataFrame:
    """The documents that ``judge`` marks as ``kept``, with their own columns.

    Columns that no judge reads are renamed meanwhile, as theirs may have the same names.
    """
    names = {c: c if c in _JUDGED_BY else f"own_{i}" for i, c in enumerate(documents.columns)}
    judged = judge(documents.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]))
    return judged.where("kept").select(*[F.col(name).alias(c) for c, name in names.items()])


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents within the quality limits of their language and source.

    Null texts count as empty and are rejected as too short; null languages and
    sources form groups of their own. Repeated rows are judged alike.
    """
    return kept_by(lambda rows: quality_rules.judge_quality(stored(quality_rules.with_measures(rows), "measured")), documents)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group that shares 80 % of its 5-word shingles.

    Ids may be missing or repeated, so rows are told apart by numbers of their own.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    groups = near_duplicates.near_duplicates(texts, words=5, similarity=0.8).select(F.col("doc_id").alias("row"), "component_id")
    groups = stored(groups.join(rows.select("row", "document.doc_id"), "row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    firsts = groups.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("members")).where("members > 1")
    dropped = stored(groups.join(firsts, "component_id").where("row != first").select("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def mix(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Half of the tokens, with more weight for small sources, languages and topics.

    Null sources and languages count as values of their own. The draw follows
    the id, so rows with one id, or without any, stay or go together.
    """
    return kept_by(source_mixing.mix_sources, documents)


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its token ids and the bytes they begin at; null texts have none."""
    return byte_bpe.encode_texts(documents, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, tables_dir)
