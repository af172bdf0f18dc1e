"""Reference SQL queries in DuckDB's dialect, used to validate job results on small datasets.

Each query is stored next to its job as `{name}.sql`. A first line of `-- uses: a, b` declares the queries `a` and `b`
as dependencies and makes them available as CTEs.
"""

from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all job queries and their shared dependencies."""
    return sorted(_SQL_FILES)


def build_query(name: str) -> str:
    """Build a self-contained query over the stored tables, with its dependencies inlined as CTEs."""
    deps, pending = {}, [name]
    while pending:
        step = pending.pop()
        first_line = _read_sql(step).partition("\n")[0]
        deps[step] = (
            first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
            if first_line.startswith(_USES_PREFIX)
            else []
        )
        pending.extend(dep for dep in deps[step] if dep not in deps)
    ctes = ",\n".join(
        f"{step} AS (\n{_read_sql(step)})"
        for step in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
