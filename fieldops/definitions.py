"""Reference DuckDB SQL for each job's expected output, with input tables exposed as views of the same name.

The queries live in the ``sql`` folder next to each job's code. They favour clarity over scalability,
and the tests compare job output against them. A query can depend on other queries by listing them
in a ``-- uses:`` directive.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _read_sql(name).splitlines()
        if line.startswith(_USES_DIRECTIVE)
        for dep in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_definition(name: str) -> bool:
    return name in _SQL_FILES
