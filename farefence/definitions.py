"""Reference SQL definitions of the job outputs, run in DuckDB over views of the input tables.

The queries favour clarity over scalability, and the tests compare the Spark jobs against them.
A ``{{name}}`` placeholder expands to the definition with that name.
"""

import re
from importlib import resources

_PACKAGES = ("farefence.plans", "farefence.streaming")


def _read_sql_files() -> dict[str, str]:
    files = (
        file
        for name in _PACKAGES
        for file in resources.files(name).joinpath("sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def sql_definitions() -> dict[str, str]:
    """Return all definitions by name, each expanded into a self-contained SQL statement."""
    templates = _read_sql_files()

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
