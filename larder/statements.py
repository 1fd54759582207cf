"""Reference SQL statements for validating query results on DuckDB.

Each statement is stored in ``sql/NAME.sql`` next to the query's code and reads the input tables by name. The
``-- uses: first, second`` directive exposes other statements as CTEs, and ``-- include: name`` inlines
that file's text. The statements favour being easy to verify over performance.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"-- include: (\w+)")


def get_statement_files() -> dict[str, Path]:
    """Return the path of every SQL statement in the library, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Build a self-contained SELECT for the named statement, with its dependencies as CTEs."""
    sql_by_name = {
        stem: path.read_text(encoding="utf-8")
        for stem, path in get_statement_files().items()
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependencies in _USES_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            f"{cte_name} AS (\n{_INCLUDE_PATTERN.sub(lambda m: sql_by_name[m[1]], sql_by_name[cte_name])})",
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
