"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``.sql`` file reads the landed tables.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` without its comment lines."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
