"""Reference SQL (DuckDB dialect) restating what each checked job returns.

``layers.sql`` defines the silver and gold layers as CTEs over the raw feed tables; each
``<job>.sql`` holds one SELECT over those CTEs. ``reference_sql(name)`` joins the two into a
single statement that runs where the raw tables are registered under their feed names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "layers")


def reference_sql(name: str) -> str:
    """The full statement checking job ``name``: the layer CTEs followed by its SELECT."""
    body = (_HERE / f"{name}.sql").read_text()
    if "-- standalone" in body:
        return body
    return (_HERE / "layers.sql").read_text() + "\n" + body
