"""Reference SQL of the queries, written for DuckDB over the input tables as views.

Each `sql/<query>.sql` file beside an operator module states what that query returns in
plain SQL. Tests run it with DuckDB and compare the rows with the Spark job's rows.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, from every sql/*.sql file in the package."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.glob("**/sql/*.sql"))}
