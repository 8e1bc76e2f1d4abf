"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.llm import (
    byte_bpe,
    chat_roles,
    language_model,
    near_duplicates,
    neighbours,
    quality_rules,
    source_mixing,
    spot_signatures,
    token_alignment,
    token_counts,
    token_shards,
    url_filter,
)
from keyroute.llm.tables import stored
from keyroute.session import new_run_dir, shared_root
from keyroute.sources.tables import read_table

# Site rules for crawled pages: (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# The id that closes a document in files of token ids.
END_ID = 1


def tokenizer_file(name: str) -> str:
    """A file of the folder in the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host STRING, path STRING, verdict STRING")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by limits drawn from its own language and source."""
    measured = quality_rules.with_measures(read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text"))
    return quality_rules.judge_quality(stored(measured.drop("text"), "measured")).drop("lang", "source")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose half of the corpus so that small sources, languages and topics weigh more."""
    return source_mixing.mix_sources(read_table(spark, tables_dir, "documents")).drop("text", "n_chars")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85 % of their 3-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, similarity=0.85)


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the roles of every conversation's turns and render them."""
    return chat_roles.format_chats(read_table(spark, tables_dir, "conversations"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens, and flag those that exceed a context of 2,048.

    Counts stay in the shared folder, so later runs only encode texts that are new to them.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sized = documents.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    counted = token_counts.count_tokens(sized, tokenizer_file("word_bpe_49k.json"), os.path.join(shared_root(spark), "keyroute", "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as byte-level BPE, decode it again, and digest both."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(documents, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a language model that has seen nine tenths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited version and with the next document."""
    found = spot_signatures.fingerprint_edits(read_table(spark, tables_dir, "documents"))
    own = F.col("signatures")
    as_text = lambda column: F.array_join(F.col(column).cast("array<string>"), " ")
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text("signatures").alias("fingerprint"), as_text("edited_signatures").alias("edited_fingerprint"),
        spot_signatures.likeness(own, F.col("edited_signatures")).alias("near_edited"),
        spot_signatures.likeness(own, F.col("next_signatures")).alias("near_next"),
    )


def write_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed shards, and read back where each document lies."""
    folder = new_run_dir(spark, "token-shards")
    token_shards.write_shards(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder, END_ID)
    return token_shards.read_shards(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align every document's tokens by two tokenizers, and count how common its aligned pairs are."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    groups = F.col("token_groups")
    digest = F.when(groups != "", F.sha2(groups, 256)).otherwise("").alias("groups_sha256")
    digested = stored(aligned.select(digest, *aligned.columns).drop("token_groups"), "aligned")
    return token_alignment.count_links(digested).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    found = neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("row_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("row_id").alias("vec_id"), "score")
