"""Reference DuckDB SQL for validating query results against a second engine.

Each query's SQL is in ``sql/<name>.sql`` within its package. It may reference the shared views in
``plans/sql`` as if they were tables.
"""

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def has_check_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL. Approximate queries and models have none."""
    return "." in query.__module__ and _get_sql_resource(query).is_file()


def load_check_sql(query: Callable) -> str:
    """Load the reference SQL for the query's default parameters, inlining shared views as CTEs."""
    sql = _get_sql_resource(query).read_text(encoding="utf-8")
    ctes = []
    for view in sorted(
        resources.files("spinledger.plans").joinpath("sql").iterdir(), key=str
    ):
        view_name = view.name.removesuffix(".sql")
        if re.search(rf"\b(FROM|JOIN) {view_name}\b", sql):
            ctes.append(f"{view_name} AS (\n{view.read_text(encoding='utf-8')})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _get_sql_resource(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return resources.files(package).joinpath("sql", f"{query.__name__}.sql")
