"""End-to-end jobs. Each job takes a session and the folder holding the input tables and returns a
DataFrame; jobs that must store results write them under the session's shared work folder."""

from __future__ import annotations

import os


def read_sql(module_file: str, name: str) -> str:
    """Reference SQL stored as ``<name>.sql`` beside a job module (DuckDB dialect, tables as views)."""
    with open(os.path.join(os.path.dirname(module_file), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
