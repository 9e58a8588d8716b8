"""Independent SQL statements of what the store, model and stream jobs return.

Each ``<name>.sql`` file states, in plain SQL over the input tables
(``games``, ``datasets``, ``pgn_lines``, ``ingest_requests``,
``prediction_requests``), the rows the job of the same name must produce
when it starts from those tables. The test suite runs them with an
embedded SQL engine and compares the rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
