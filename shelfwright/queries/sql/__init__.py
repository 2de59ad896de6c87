"""Independent reference implementations of the queries in DuckDB SQL.

Each file contains one SELECT and is named after its result. It can reference the crawl tables
and use the other files as tables.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (path.name for path in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build self-contained SQL for the named statement, including its dependencies as CTEs."""
    statement_names, ctes = names(), {}

    def add_cte(cte_name: str) -> None:
        body = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
            if dependency in statement_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = body

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
