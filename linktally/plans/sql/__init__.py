"""DuckDB SQL reference implementations of the exact queries.

The statements share no code with the Spark jobs, and the tests compare their results. A statement references
the archive's tables by name, and may reference any other statement in this package by its file name.
"""

import re
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN) ([a-z_]+)\b")


def _read_sql_file(name: str) -> str | None:
    file = files(__name__) / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists; estimates and models have none."""
    return _read_sql_file(name) is not None


def build_standalone_query(query: str, **overrides: str) -> str:
    """Prepend the statements that `query` depends on as CTEs; `overrides` replaces statements by name."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            if name not in ctes and (
                definition := overrides.get(name) or _read_sql_file(name)
            ):
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(query)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)"


def get_statement(name: str) -> str:
    """Return the named statement as a standalone query."""
    return build_standalone_query(f"SELECT * FROM {name}")
