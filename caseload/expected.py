"""Reference SQL for each job's expected output, used to validate the jobs with DuckDB.

Each statement is stored next to the job's code in a .sql file of the same name. A statement can
select from another by file name, which lets them share definitions such as `daily_figures`.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> dict[str, str]:
    statement = _load_statements()[name]
    dependencies: dict[str, str] = {}
    for relation in _RELATION_PATTERN.findall(statement):
        if relation != name and relation in _load_statements():
            dependencies |= _resolve_dependencies(relation)
    return dependencies | {name: statement}


def has_expected_sql(name: str) -> bool:
    return name in _load_statements()


def build_expected_sql(name: str) -> str:
    """Build a self-contained query for the job `name` over views named after the input tables."""
    ctes = [
        f"{relation} AS (\n{body})"
        for relation, body in _resolve_dependencies(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
