"""Reference SQL (DuckDB dialect) stating what jobs return, one ``.sql`` file
per job in the ``sql`` folder beside this module, named after the job.

The SQL reads the input tables as views named after them. Common table expressions that
several jobs share are in ``sql/parts``, and ``{name}`` stands for them. Tests run each
statement in DuckDB and compare it with the Spark job's rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text for every job that has reference SQL."""
    parts = {p.stem: p.read_text().rstrip() for p in sorted((SQL_DIR / "parts").glob("*.sql"))}
    queries = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        sql = path.read_text()
        for name, part in parts.items():
            sql = sql.replace(f"{{{name}}}", part)
        queries[path.stem] = sql
    return queries
