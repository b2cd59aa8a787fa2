"""DataFrame operators of the acquisition analytics, one module per subject area.

Several analyses also ship an independent DuckDB statement that states what
they return (``<name>.sql`` beside this file); the test suite compares each
operator with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement describing analysis ``name``, or None if it has none.

    The statement reads the warehouse tables as views named after the tables.
    """
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
