"""Schema ids and field layouts from a deployment's schema registry table.

A registry has one row per registered schema: ``schema_id``, ``subject``,
``version`` and ``schema_text``, the record schema as JSON.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
def field_layout(schema_text: str) -> list[tuple[str, str]]:
    """The fields of a record schema in order, as (name, kind) with kind ``string``, ``long`` or ``optional``."""
    layout = []
    for field in json.loads(schema_text)["fields"]:
        kind = field["type"]
        if kind == ["null", "string"]:
            layout.append((field["name"], "optional"))
        elif kind in ("string", "long"):
            layout.append((field["name"], kind))
        else:
            raise ValueError(f"field {field['name']} has a type that frames can't be read with: {kind}")
    return layout


def subject_layouts(registry: DataFrame, subject: str, versions: list[int] | None = None) -> dict[int, list[tuple[str, str]]]:
    """The field layout of every schema id of one subject, or of some of its ``versions``.

    One subject's versions are few, and a job fixes them when it starts.
    """
    own = registry.where(F.col("subject") == subject)
    if versions is not None:
        own = own.where(F.col("version").isin(versions))
    return {int(row["schema_id"]): field_layout(row["schema_text"]) for row in own.select("schema_id", "schema_text").collect()}


def latest_schema_id(registry: DataFrame, subject: str) -> int:
    """The schema id of a subject's greatest version."""
    newest = registry.where(F.col("subject") == subject).agg(F.max_by("schema_id", "version")).first()[0]
    if newest is None:
        raise ValueError(f"the registry has no schema for {subject}")
    return int(newest)
