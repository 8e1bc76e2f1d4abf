"""Reference SQL, in the DuckDB dialect, for queries whose result plain SQL can state.

Each statement lives beside the plans in ``sql/<query>.sql`` and reads the
landed tables as views named after them. Queries that decode frames or
repair UTF-8 have no statement here; their checks are the brute-force
statements in the tests.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {path.stem: path.read_text() for path in sorted(_SQL_DIR.glob("*.sql"))}

# The snapshot merged from the input stream ends equal to the batch snapshot.
ORACLE_SQL["upsert_key_snapshot_stream"] = ORACLE_SQL["compact_topic_snapshot"]
