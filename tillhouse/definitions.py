"""DuckDB reference queries for verifying job results, sharing no code with the jobs.

Each ``<job>.sql`` is stored next to its job. A ``-- uses: a, b`` directive includes the named
files as CTEs; files prefixed with an underscore are used only as dependencies.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained query for each job, reading views named after the shop's tables."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte_name
                for dep in direct_deps
                for cte_name in (*resolve_dependencies(dep), dep)
            )
        )

    def build_query(name: str) -> str:
        ctes = [
            f"{dep} AS MATERIALIZED (\n{sql_by_name[dep]})"
            for dep in resolve_dependencies(name)
        ]
        if not ctes:
            return sql_by_name[name]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql_by_name[name]})"

    return {name: build_query(name) for name in sql_by_name if not name.startswith("_")}
