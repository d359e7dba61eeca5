"""Expected results stated in SQL, used to check the Spark jobs.

Each ``<job name>.sql`` file beside the code of a job is DuckDB SQL over the
raw inputs registered as views under their own names (``movies``, ``ratings``,
``tags``, ...).  It states what the job returns, with the same columns.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, for every ``.sql`` file in the package."""
    out = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
