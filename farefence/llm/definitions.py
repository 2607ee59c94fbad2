"""Reference DuckDB SQL definitions for the results that can be expressed in SQL."""

from importlib import resources


def sql_definition(name: str) -> str:
    """Load the named SQL statement, which runs over views of the input tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
