"""DuckDB SQL that states what some queries return, used to test them.

Each ``<query>.sql`` file is a self-contained statement over the source
tables registered as views under their own names; files may start with the
shared clean-transactions prelude by including the line ``-- @clean``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
CLEAN_MARK = "-- @clean"


def clean_prelude() -> str:
    return (HERE / "clean_transactions.sqlinc").read_text()


def load_sql_checks() -> dict[str, str]:
    out = {}
    for path in sorted(HERE.glob("*.sql")):
        text = path.read_text()
        if text.startswith(CLEAN_MARK):
            text = clean_prelude() + text[len(CLEAN_MARK):]
        out[path.stem] = text
    return out
