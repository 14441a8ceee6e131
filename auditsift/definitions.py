"""Reference SQL definitions for validating query results against a second engine.

Each ``sql/<name>.sql`` next to a job's code is a single DuckDB ``SELECT``, written for clarity over
speed. It references the input tables by name, plus any definitions listed in its ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_definition_sql(name: str) -> str:
    """Build a single statement over the input tables, inlining the definition and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", definitions()[name], re.MULTILINE)
    deps = [
        dep
        for direct_dep in (match[1].split(", ") if match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))
