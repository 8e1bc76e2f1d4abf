"""The routing rules: validate each transaction by its key and send it on.

Every decodable transaction takes exactly one branch, the first whose
predicate holds: a key of exactly ``bad`` makes a failure carrying a fixed
error text, and everything else, null keys included, becomes a charge. A
charge carries no amount; it copies the transaction id. Records that can't be
decoded are quarantined with their decode error instead of stopping the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.functions.keys import BAD_KEY_MESSAGE, is_bad_key
from keyroute.functions.wire import encode_frame
from keyroute.operators.decode import CHARGE_SCHEMA_ID, FAILURE_SCHEMA_ID

CHARGE = "charge"
FAILED = "failed"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Rule:
    """One validation rule: records matching ``predicate`` fail with ``message``."""

    predicate: Column
    message: str


def default_rules() -> list[Rule]:
    """The service's rules: a key of exactly ``bad`` is rejected."""
    return [Rule(is_bad_key(F.col("key_bytes")), BAD_KEY_MESSAGE)]


def flag_bad_keys(txns: DataFrame) -> DataFrame:
    """Add ``is_bad``: the key bytes are exactly ``bad``. Never null."""
    return txns.withColumn("is_bad", is_bad_key(F.col("key_bytes")))


def branch_first_match(txns: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``route`` and ``error`` from the first rule that matches.

    A record matching no rule takes the catch-all ``charge`` branch, so each
    record lands in exactly one branch.
    """
    rules = list(rules) if rules is not None else default_rules()
    route, error = None, None
    for rule in rules:
        route = F.when(rule.predicate, F.lit(FAILED)) if route is None else route.when(rule.predicate, F.lit(FAILED))
        error = (
            F.when(rule.predicate, F.lit(rule.message))
            if error is None
            else error.when(rule.predicate, F.lit(rule.message))
        )
    route = route.otherwise(F.lit(CHARGE)) if route is not None else F.lit(CHARGE)
    error = error if error is not None else F.lit(None).cast("string")
    return txns.withColumn("route", route).withColumn("error", error)


def output_value(charge_schema_id: int = CHARGE_SCHEMA_ID, failure_schema_id: int = FAILURE_SCHEMA_ID) -> Column:
    """The frame written for a routed row: a charge or a failure frame, null otherwise."""
    route = F.col("route")
    return (
        F.when(route == CHARGE, encode_frame(charge_schema_id, F.col("txn_id")))
        .when(route == FAILED, encode_frame(failure_schema_id, F.col("txn_id"), F.col("error")))
    )


def route_transactions(txns: DataFrame, rules: Sequence[Rule] | None = None, out_value: Column | None = None) -> DataFrame:
    """Route decoded transactions, quarantining the ones that didn't decode.

    Adds ``route`` (``charge``, ``failed`` or ``quarantine``), ``error`` (the
    rule's message, or the decode error on quarantine) and ``out_value`` (the
    charge or failure frame; null on quarantine), by default under this
    service's own schema ids. A null value is quarantined like any other
    undecodable record.
    """
    branched = branch_first_match(txns, rules)
    readable = F.col("decode_error").isNull()
    return (
        branched.withColumn("route", F.when(readable, F.col("route")).otherwise(F.lit(QUARANTINE)))
        .withColumn("error", F.when(readable, F.col("error")).otherwise(F.col("decode_error")))
        .withColumn("out_value", output_value() if out_value is None else out_value)
    )


def require_decodable(txns: DataFrame) -> DataFrame:
    """Fail the job on the first record whose value is null or can't be decoded.

    The check sits inside the ``txn_id`` expression itself, so it can't be
    pruned away by the optimizer while ``txn_id`` is used.
    """
    failure = F.raise_error(
        F.concat(
            F.lit("undecodable record at partition "),
            F.col("src_partition").cast("string"),
            F.lit(" offset "),
            F.col("src_offset").cast("string"),
            F.lit(": "),
            F.col("decode_error"),
        )
    )
    return txns.withColumn(
        "txn_id", F.when(F.col("decode_error").isNull(), F.col("txn_id")).otherwise(failure.cast("string"))
    )


def to_charges(routed: DataFrame) -> DataFrame:
    """Charges: routed rows of the catch-all branch."""
    return routed.where(F.col("route") == CHARGE)


def to_failures(routed: DataFrame) -> DataFrame:
    """Failures: routed rows rejected by a rule, with its error text."""
    return routed.where(F.col("route") == FAILED)


ROUTED_COLUMNS = ("src_partition", "src_offset", "key", "txn_id", "route", "error", "out_value", "ts")
ROUTED_SCHEMA = (
    "src_partition INT, src_offset BIGINT, key STRING, txn_id STRING, route STRING, error STRING, out_value BINARY, ts TIMESTAMP"
)
