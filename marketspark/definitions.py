"""Reference SQL definitions of the queries, used for documentation and testing.

Each ``sql/<name>.sql`` next to a query defines its expected result in DuckDB SQL, favoring clarity
over scalability. A ``-- uses: a, b`` line declares dependencies on other definitions, which are
referenced as tables. The library itself never executes this SQL.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    resolved_deps = [
        cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*resolved_deps, name]))
