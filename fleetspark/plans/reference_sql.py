"""Reference SQL for the jobs whose results SQL can state exactly.

Each ``sql/<name>.sql`` file holds the final SELECT of one job; the shared
definitions in ``sql/_segments.sql`` (pings, parsed times, segments, hourly
weather and the statistics built on them) are prepended.  The statements are
written for DuckDB over the tables registered as views under their names, and
the tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def shared_definitions() -> str:
    return (SQL_DIR / "_segments.sql").read_text()


def statement(name: str) -> str:
    """The full statement for one job: shared definitions, then its SELECT."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return shared_definitions() + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
