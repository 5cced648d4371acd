"""SQL statements of what the queries return, for checking them with DuckDB.

Each ``.sql`` file in a ``sql`` folder beside a module states, over the raw
tables registered as views under their own names, the rows the query of the
same name returns.  They are independent restatements used by the tests.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def load_oracles() -> dict[str, str]:
    out = {}
    for path in sorted(_ROOT.glob("*/sql/*.sql")):
        out[path.stem] = path.read_text()
    return out


ORACLE_SQL = load_oracles()
