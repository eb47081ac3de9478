"""DuckDB statements of what some jobs return, over the input tables registered as views.

Each ``<job>.sql`` file in this folder sits beside the job's code and states its
result independently of Spark; the tests run it with DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
