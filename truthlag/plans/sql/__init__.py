"""Reference implementations of the built-in queries in plain DuckDB SQL.

The SQL is deliberately naive, enumerating every pair and using textbook formulas, so that it
verifies the scalable implementations independently. ``NAME.sql`` implements the query of that
name and may reference the CTEs defined in ``shared``.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def load_sql(name: str) -> str:
    """Load a query's reference SQL, ready to run against the stored tables."""
    return with_shared_ctes((_FOLDER / f"{name}.sql").read_text("utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query references, in dependency order."""
    shared_ctes = {
        path.stem: path.read_text("utf-8")
        for path in (_FOLDER / "shared").glob("*.sql")
    }
    used_ctes = {}

    def add_dependencies(sql: str) -> None:
        for relation in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if relation in shared_ctes and relation not in used_ctes:
                add_dependencies(shared_ctes[relation])
                used_ctes[relation] = shared_ctes[relation]

    add_dependencies(query)
    ctes = (
        f"{relation} AS (\n{sql})"
        for relation, sql in {**used_ctes, "result": query}.items()
    )
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
