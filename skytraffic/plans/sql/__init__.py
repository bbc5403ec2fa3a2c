"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` is appended to ``prelude.sql``, which defines the shared
building blocks (snapshot, conformed geography, typed airports, dimension).
The texts run over the landed tables registered as views under their own
names and serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def prelude() -> str:
    """The shared WITH clause every reference query is appended to."""
    return (_HERE / "prelude.sql").read_text()


def reference_sql(name: str) -> str:
    return prelude() + "\n" + (_HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "prelude")
