"""Reference SQL definitions of the exact queries, in DuckDB's dialect.

Each definition is in the ``sql`` directory next to its query's code. It favors clarity over scalability, and the
tests compare the Spark job against it. A ``-- uses: a, b`` line declares dependencies that are included as CTEs.
``$name`` inlines a definition as a subquery, so that it reads any table redefined in the enclosing scope.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def definition_names() -> list[str]:
    return sorted(_load_definitions())


def definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name`` that depends only on the input tables."""
    deps, pending = {}, [name]
    while pending:
        cte = pending.pop()
        uses_match = re.search(
            r"^-- uses: (.+)$", _load_definitions()[cte], re.MULTILINE
        )
        deps[cte] = uses_match[1].split(", ") if uses_match else []
        pending += deps[cte]
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return re.sub(
        r"\$(\w+)",
        lambda match: f"({definition(match[1])})",
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
