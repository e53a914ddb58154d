"""DuckDB statements that state what the queries return, used to test them.

Each ``sql/<query>.sql`` file is one statement over the tables registered as
views under their own names.  Shared common table expressions live in
``sql/<fragment>.sql`` and are spliced in where a statement says
``/*fragment*/``.
"""

from __future__ import annotations

import re
from importlib import resources

FRAGMENTS = ("feed_records", "stored_merges", "archive_windows", "text_tokens")


def _read(name: str) -> str:
    return resources.files("heatwave.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The DuckDB statement for query ``name`` with its fragments spliced in."""
    text = _read(name)
    for frag in FRAGMENTS:
        marker = f"/*{frag}*/"
        if marker in text:
            body = "\n".join(line for line in _read(frag).splitlines() if not line.startswith("--"))
            text = text.replace(marker, body)
    return text


def available() -> list[str]:
    """Query names that have a reference statement."""
    names = []
    for entry in resources.files("heatwave.plans").joinpath("sql").iterdir():
        stem = re.sub(r"\.sql$", "", entry.name)
        if entry.name.endswith(".sql") and stem not in FRAGMENTS:
            names.append(stem)
    return sorted(names)
