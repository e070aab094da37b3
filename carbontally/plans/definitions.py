"""Reference implementations of the queries in DuckDB SQL over the raw tables, used as test oracles.

Each ``.sql`` file defines one relation named after the file. A first line such as
``-- uses: trip_star, purchase_star`` declares its dependencies. A ``$name`` placeholder expands to
another relation's full statement, so that it can be applied to other inputs by shadowing its tables.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class SqlDefinitions:
    """Registry of the SQL relations defined in this package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            file.stem: file.read_text("utf-8")
            for directory in search_dirs
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement for a relation, with its dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            relation = pending.pop()
            first_line = self._texts[relation].partition("\n")[0]
            dependencies[relation] = (
                first_line[len(_USES_DIRECTIVE) :].replace(",", " ").split()
                if first_line.startswith(_USES_DIRECTIVE)
                else []
            )
            pending += [
                dependency
                for dependency in dependencies[relation]
                if dependency not in dependencies
            ]
        ctes = (
            f"{relation} AS (\n{self._texts[relation]})"
            for relation in TopologicalSorter(dependencies).static_order()
        )
        return self.expand("WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}")

    def expand(self, statement: str) -> str:
        """Replace each ``$name`` placeholder with that relation's statement as a subquery."""
        return re.sub(
            r"\$([a-z_]+)", lambda match: f"({self.statement(match[1])})", statement
        )
