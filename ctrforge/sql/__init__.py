"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``.sql`` file runs over the input tables registered as views under their
own names; the tests compare the matching job's output with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
