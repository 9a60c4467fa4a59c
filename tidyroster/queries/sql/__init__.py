"""Reference implementations of the queries in plain DuckDB SQL.

Each ``.sql`` file is a single ``SELECT`` over the exported tables, written to be easy to verify
rather than fast. Tests compare its result with the Spark query of the same name. A first line of
the form ``-- uses: a, b`` makes the results of other files available as CTEs.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a SQL file as a self-contained statement with its dependencies inlined."""
    return expand_dependencies(_read_sql_file(name))


def expand_dependencies(query: str) -> str:
    """Return ``query`` with its direct and transitive dependencies prepended as CTEs."""
    ctes = [
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(query).items()
    ]
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> dict[str, str]:
    first_line = query.lstrip().partition("\n")[0]
    dependencies: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            dependencies |= {
                **_resolve_dependencies(_read_sql_file(name)),
                name: _read_sql_file(name),
            }
    return dependencies
