"""DuckDB reference queries used to test the Spark jobs.

Each ``<query>.sql`` file beside the job's module states in SQL what that job
returns, over the raw input tables registered as views under their dataset
names. ``plans/keyed_inputs.sql`` holds the shared definitions (validated and
keyed inputs, decoded topics) that every statement starts from.
"""

from __future__ import annotations

import os
from functools import lru_cache

_HERE = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = [os.path.join(_HERE, "plans"), os.path.join(_HERE, "streaming")]
_SHARED = os.path.join(_HERE, "plans", "keyed_inputs.sql")


@lru_cache(maxsize=None)
def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def names() -> list[str]:
    out = []
    for folder in _FOLDERS:
        for fn in sorted(os.listdir(folder)):
            if fn.endswith(".sql") and fn != "keyed_inputs.sql":
                out.append(fn[:-4])
    return out


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            body = _read(path).strip()
            break
    else:
        raise KeyError(name)
    shared = "\n".join(line for line in _read(_SHARED).splitlines() if not line.startswith("--"))
    if body[:4].upper() == "WITH":
        return f"WITH {shared.strip()},\n{body[4:].lstrip()}"
    return f"WITH {shared.strip()}\n{body}"
