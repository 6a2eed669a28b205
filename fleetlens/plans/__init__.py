"""Named jobs: each reads a folder of tables and returns one result DataFrame.

Every job takes ``(spark, tables_dir)``. Jobs with side effects (writing a new
version of a table, exporting files) have a separate ``*_job`` function that
takes the output location explicitly.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def result_sql(name: str) -> str:
    """DuckDB SQL stating the result of the job ``name`` over views of the tables."""
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
