"""Load the DuckDB reference statements that define each query's expected results."""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in _SQL_DIR.glob("*/*.sql"))


def _gather(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    if name not in sql_by_name:
        (path,) = _SQL_DIR.glob(f"*/{name}.sql")
        sql = path.read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _gather(dependency, sql_by_name)
        sql_by_name[name] = sql
    return sql_by_name


def statement(name: str) -> str:
    """Build a SQL statement over the fleet tables, with its `-- uses:` dependencies as CTEs."""
    ctes = [f"{cte_name} AS (\n{sql})" for cte_name, sql in _gather(name, {}).items()]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
