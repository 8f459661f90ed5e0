"""DuckDB SQL stating the result of queries whose answer plain SQL can express.

Each ``sql/<query>.sql`` file reads the tables as views named after them; the
tests compare the Spark job with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_expected_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
