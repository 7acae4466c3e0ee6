"""DuckDB SQL stating what some jobs return, kept beside the jobs as their tests.

Each ``sql/<job>.sql`` file is written independently of the DataFrame code and
reads the tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def duckdb_statement(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns."""
    return (_FOLDER / f"{name}.sql").read_text()
