"""Reference SQL for the batch queries, in DuckDB's dialect.

Each ``sql/<query>.sql`` file states what the query of the same name returns,
over the landed tables registered as views under their own names.  Tests run
it in DuckDB and compare it with the Spark result.  The duration rule and the
banding are shared definitions in ``sql/_shared.sql``; each statement is that
``WITH`` list followed by the query itself, so every entry is one statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> one DuckDB statement."""
    shared = (SQL_DIR / "_shared.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = f"WITH {shared}\n{path.read_text()}"
    return out
