"""DuckDB SQL stating what several jobs return, used to test the Spark jobs.

Each ``NAME.sql`` file here computes the result of the job of the same name
over the raw tables, registered as views under their own names
(``carrier_registry``, ``plan_catalog``, ``enrollment_counts``,
``ledger_balances``, ``csv_lines``, ``load_manifest``). The SQL is written
from each job's definition, independently of the Spark code, and is only
practical at test sizes. DuckDB has no function for title case; register one
named ``title_case`` before running a statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _compose(shared: str, body: str) -> str:
    """Prefix a query body with the shared star CTEs.

    A body either is a single ``SELECT`` or starts with further CTEs of its
    own (``name AS (...)``) followed by its final ``SELECT``.
    """
    head = body.lstrip().split(None, 1)[0].upper()
    joiner = "\n" if head in ("SELECT", "FROM") else ",\n"
    return "WITH " + shared.strip().rstrip(",") + joiner + body.strip() + "\n"
