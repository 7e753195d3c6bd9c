"""Reference implementations of the queries in plain SQL for DuckDB.

Spark never runs these files: the tests compare each query with the file of the same name. Each
file is one ``SELECT`` over the input tables and the dependencies listed in its ``-- uses:`` lines.
A ``{{name}}`` placeholder expands to another file's full statement, so that it can be run over
modified input tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load each SQL file here and in ``extra_folders`` as a statement over only the input tables."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (Path(__file__).parent, *extra_folders)
        for path in sorted(folder.glob("*.sql"))
    }

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(templates[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                resolved
                for dep in direct_deps
                for resolved in (*resolve_deps(dep), dep)
            )
        )

    def render_select(name: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: build_statement(match[1]), templates[name]
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{render_select(dep)})" for dep in resolve_deps(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{render_select(name)})"
            if ctes
            else render_select(name)
        )

    return {name: build_statement(name) for name in templates}
