"""DuckDB SQL reference implementations of the queries under the default settings.

The statements run over the stored tables, registered as views of the same name. They are not
optimised for scale, so they serve as a readable specification and an independent check.
"""

import re
from collections.abc import Container
from importlib import resources


def _load_statements() -> dict[str, str]:
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def list_sql_names() -> list[str]:
    """List the names of all statements, including those used only as dependencies."""
    return sorted(_load_statements())


def build_equivalent_sql(name: str, given: Container[str] = ()) -> str:
    """Build the named query with its dependencies as CTEs, except those ``given`` as tables."""
    statements, ctes = _load_statements(), {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[cte_name]):
            if (
                dependency in statements
                and dependency not in ctes
                and dependency not in given
            ):
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
