"""Reference SQL definitions of the queries, in the DuckDB dialect.

They specify the expected results that the Spark jobs are tested against and are not designed to scale. A definition
references input tables and other definitions by name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the names of all definitions, covering both queries and their shared intermediate steps."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def build_query(name: str) -> str:
    """Build a single SQL statement that computes `name` from the input tables."""
    return with_ctes(f"SELECT * FROM {name}")


def with_ctes(statement: str) -> str:
    """Prepend a CTE for each definition that `statement` references, directly or transitively."""
    known_names, ctes = set(names()), {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in known_names and name not in ctes:
                body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(statement)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\n{statement}" if ctes else statement
