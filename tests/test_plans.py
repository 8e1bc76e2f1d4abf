"""Plan shapes: what reaches the Parquet scan and how many shuffles a query needs."""

from __future__ import annotations

import os
import re

from keyroute.plans import batch


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    """The columns each Parquet scan reads, in scan order."""
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", physical(df))
    return [",".join(re.sub(r"#\d+L?", "", c) for c in scan.split(",")) for scan in scans]


def test_key_flags_read_no_values(spark, data_root):
    df = batch.flag_bad_keys(spark, os.path.join(data_root, "sf0.001"))
    assert read_schemas(df) == ["key,partition,offset"]


def test_decoding_shuffles_once_and_stays_in_the_jvm(spark, data_root):
    plan = physical(batch.decode_transactions(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_read_only_what_they_use(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    scans = set(read_schemas(batch.offset_resets(spark, tables)))
    assert scans == {"commit_id,group_id,topic,partition,committed_offset,committed_at"}
    for schema in read_schemas(batch.out_of_order_records(spark, tables)):
        assert "value" not in schema and "key" not in schema


def test_exported_lines_are_read_back_not_computed_again(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for export in (batch.export_keyed_lines, batch.export_output_lines):
        plan = physical(export(spark, tables))
        assert "Exchange" not in plan and plan.count("FileScan parquet") == 1
