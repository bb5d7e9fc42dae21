"""Plain SQL statements of what some table jobs return, over the source tables as
views under their own names.  Tests run them in DuckDB and compare the results with
the Spark jobs; they are a statement of the semantics, not an execution path."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text saved as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
