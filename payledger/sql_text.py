"""Load the DuckDB reference queries from each package's `sql` directory.

They are written for clarity rather than scale, and the tests check the Spark jobs against them. A
file declares its dependencies in a comment such as `-- uses: import_queue, voucher_headers`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named query with its dependencies inlined."""
    return load_sql_file(_SQL_FILES[name])


def load_sql_file(path: Path) -> str:
    """Load the query in a file, inlining its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_ctes(path, ctes)
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {path.stem}"


def _collect_ctes(path: Path, ctes: dict[str, str]) -> None:
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            if dependency not in ctes:
                _collect_ctes(_SQL_FILES[dependency], ctes)
    ctes[path.stem] = sql
