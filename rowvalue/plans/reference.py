"""Reference SQL for DuckDB, each statement stating what one job returns.

The statements are written in a different formulation from the Spark plans
(an inverted index and brute-force pair checks instead of the signature join and
the kernels), so agreement between the two is evidence for both.  A file whose
first line is ``-- with: <name>`` is prefixed by the shared definitions in
``<name>.sql``.  Tables are views named as in the data folder.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- with:"):
        prelude = first.split(":", 1)[1].strip()
        text = reference_sql(prelude) + "\n" + text
    return text


def available() -> list[str]:
    """Names with a complete reference statement (shared preludes excluded)."""
    preludes = {"workload_clauses", "relation_rows", "selection_files"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in preludes)
