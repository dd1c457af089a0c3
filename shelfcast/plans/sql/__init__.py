"""DuckDB SQL reference implementations of the deterministic queries.

The tests compare each query with the SQL file of the same name. A file's ``-- uses:`` header lists
its dependencies. ``raw_lines`` is an alias for ``invoice_lines``, unless the query's own file
overrides the source with a ``-- raw_lines:`` header.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_standalone_sql(name: str) -> str:
    """Build the SQL for ``name`` over the input tables, with all its dependencies as CTEs."""
    source = _parse_header_list(name, "raw_lines")
    ctes: dict[str, str] = {}

    def add_cte(cte: str) -> None:
        if cte in ctes:
            return
        for dependency in (
            source if cte == "raw_lines" else _parse_header_list(cte, "uses")
        ):
            add_cte(dependency)
        if cte == "raw_lines":
            ctes[cte] = f"SELECT * FROM {source[0] if source else 'invoice_lines'}"
        else:
            ctes[cte] = _read_sql_file(cte)

    for dependency in _parse_header_list(name, "uses"):
        add_cte(dependency)
    ctes[name] = _read_sql_file(name)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql}\n)" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _parse_header_list(name: str, header: str) -> list[str]:
    lines = re.findall(
        rf"^-- {header}: (.+)$", _read_sql_file(name), flags=re.MULTILINE
    )
    return [item for line in lines for item in line.split(", ")]
