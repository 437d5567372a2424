"""Reference SQL for jobs whose result can be stated in SQL.

Each query is a ``.sql`` file beside the job catalog, named after the job it
states. Shared steps live in ``<name>_cte.sql`` files and are spliced in
where a query says ``-- @<name>``. The tests run these in DuckDB over the
same tables (registered as views under their table names) and compare them
with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_MARK = re.compile(r"-- @(\w+)")


def _read(file: str) -> str:
    return resources.files(__package__).joinpath(file).read_text()


def load(name: str) -> str:
    """SQL text of ``name`` with every ``-- @step`` expanded."""
    text = _read(f"{name}.sql")
    while True:
        m = _MARK.search(text)
        if not m:
            return text
        text = text[:m.start()] + _read(f"{m.group(1)}_cte.sql").strip() + text[m.end():]


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.endswith("_cte.sql"))


SQL_BY_JOB: dict[str, str] = {n: load(n) for n in names()}
