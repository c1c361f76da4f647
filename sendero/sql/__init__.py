"""SQL statements (DuckDB dialect) of what some queries return.

Each ``<name>.sql`` file in this folder computes the same result as the
query of that name over views named after the raw tables; the test suite
compares the two.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))


def sql_statements() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(_DIR, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
