"""Copies of the input topic that show no account and no transaction id."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.functions.keys import is_bad_key
from keyroute.functions.wire import BAD_LENGTH, HEADER_BYTES, encode_frame
from keyroute.operators.decode import INPUT_SCHEMA_ID, distinct_transactions

# HMAC works on blocks of 64 bytes.
_BLOCK = 64


def keyed_digest(data: Column, secret: bytes) -> Column:
    """The HMAC-SHA256 of binary data, in lowercase hex."""
    if len(secret) > _BLOCK:
        secret = hashlib.sha256(secret).digest()
    padded = secret.ljust(_BLOCK, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in padded).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, data), 256))), 256)


def mask_records(records: DataFrame, secret: bytes) -> DataFrame:
    """Distinct input records with masked keys and transaction ids, in the layout of a landed topic.

    Equal keys get equal masks, so compaction and partitions work as before,
    and each record takes the same route, or has the same decode error, as the
    original. Null keys and the exact key ``bad`` stay. Of values that can't be
    decoded only the header is kept, and headers of records are left out.

    Without ``secret``, guessed accounts can't be looked up in the copy. Spark
    shows it in query plans, so keep the event log of this job as safe as the topic.
    """
    mask = lambda kind, data: keyed_digest(F.concat(F.lit(kind).cast("binary"), data), secret)
    key, value, error = F.col("key_bytes"), F.col("value"), F.col("decode_error")
    # A length of -1 is as unreadable as the one it stands for.
    rest = F.when(error == BAD_LENGTH, F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("")))
    masked_value = F.when(error.isNull(), encode_frame(INPUT_SCHEMA_ID, mask("txn:", F.col("txn_id").cast("binary")))).otherwise(
        F.concat(F.substring(value, 1, HEADER_BYTES), rest)
    )
    return distinct_transactions(records).select(
        F.when(key.isNull() | is_bad_key(key), key).otherwise(mask("key:", key).cast("binary")).alias("key"),
        masked_value.alias("value"),
        "topic",
        F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"),
        F.col("ts").alias("timestamp"),
        "timestampType",
        F.lit(None).cast("array<struct<key: string, value: binary>>").alias("headers"),
    )
