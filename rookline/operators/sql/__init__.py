"""Independent SQL statements of what the reports return.

Each ``<name>.sql`` file states, in plain ANSI-style SQL over tables named
``games``, ``datasets``, ``pgn_lines`` and so on, the rows the report of
the same name must produce. The test suite runs them with an embedded SQL
engine and compares the rows with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
