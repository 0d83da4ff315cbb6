"""Reference DuckDB queries that define each job's expected result independently of Spark.

Each ``.sql`` file next to the jobs defines one relation, named after the file. Its ``-- needs:`` line lists
its dependencies. An entry such as ``rental_lines=feed_lines`` takes a relation's definition from another
file, so the rules for one export can be reused for the feed and for delivered files.
"""

from __future__ import annotations

import re
from pathlib import Path


class ExpectedResults:
    """Registry of the SQL relations defined in this package and in any extra folders."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def sql(self, name: str) -> str:
        """Build a self-contained query for a relation. Expects views named after the dataset's tables."""
        definitions: dict[str, str] = {}
        self._define(name, name, definitions)
        ctes = ",\n".join(
            f"{relation} AS MATERIALIZED (\n{query})"
            for relation, query in definitions.items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _define(self, relation: str, source: str, definitions: dict[str, str]) -> None:
        if relation in definitions:
            return
        query = self._texts[source]
        for dependencies in re.findall(r"^-- needs: (.+)$", query, re.MULTILINE):
            for entry in dependencies.split(", "):
                dependency, _, source_override = entry.partition("=")
                self._define(dependency, source_override or dependency, definitions)
        definitions[relation] = query
