"""Reference implementations of the queries in DuckDB SQL, over views of the input tables.

The tests compare query results against these statements, so they favor clarity over performance.
A file declares its dependencies on the first line with `-- uses: ...` and references them as tables.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared intermediate results."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a standalone SQL statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load a statement and its transitive dependencies, keyed by name in dependency order."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    statements = {}
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split():
            statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}
