"""Reference implementations in DuckDB SQL, used to cross-check query results.

``sql/<name>.sql`` is a statement over the input tables. Its ``-- uses:`` line lists its dependencies: the other
definitions that it reads as tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}
