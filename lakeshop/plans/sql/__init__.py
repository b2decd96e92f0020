"""DuckDB SQL stating the results of jobs whose output plain SQL can express.

Each ``NAME.sql`` reads the feed tables registered as views under their
names and returns what the job ``NAME`` returns; the test suite runs both
and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of ``NAME.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
