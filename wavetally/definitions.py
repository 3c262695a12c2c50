"""Reference SQL definitions of the exact results, used to validate the Spark plans with DuckDB.

Each ``sql/<name>.sql`` file next to a query's code is a straightforward implementation of that
query with the default settings. A ``-- uses: a, b`` line declares the other definitions that it
reads as tables. Input tables must be registered as views with the same names.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL definitions in this package and any extra directories."""

    def __init__(self, extra_dirs: Iterable[Path] = ()):
        search_dirs = [Path(__file__).parent, *extra_dirs]
        self._files = {
            file.stem: file for root in search_dirs for file in root.rglob("sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def steps(self, name: str) -> dict[str, str]:
        """Return the SQL of a definition and its dependencies by name, in topological order."""
        sql = self._files[name].read_text(encoding="utf-8")
        resolved: dict[str, str] = {}
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in resolved:
                    resolved |= self.steps(dependency)
        return resolved | {name: sql}

    def statement(self, name: str) -> str:
        """Return a definition as one statement over the input tables, with dependencies as CTEs."""
        ctes = (
            f"{step} AS MATERIALIZED (\n{sql})"
            for step, sql in self.steps(name).items()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
