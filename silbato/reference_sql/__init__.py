"""Reference SQL (DuckDB dialect) stating what some queries return, one `.sql` file per query.

The files read the input tables registered as views under their own names
and are used by the tests to check the Spark jobs against an independent
formulation. Those in `over_warehouse` continue the common table expressions
of `warehouse.sql`.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def all_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    shared = (_HERE / "warehouse.sql").read_text(encoding="utf-8")
    out = {f.stem: f.read_text(encoding="utf-8") for f in _HERE.glob("*.sql") if f.stem != "warehouse"}
    out |= {f.stem: shared + f.read_text(encoding="utf-8") for f in (_HERE / "over_warehouse").glob("*.sql")}
    return dict(sorted(out.items()))
