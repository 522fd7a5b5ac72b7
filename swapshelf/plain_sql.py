"""Reference DuckDB queries that the tests use to verify job output.

Each query is stored under the job's name in the `sql` directory of its package, and references the
exported tables by name. A `{{package/name}}` placeholder expands to another query as a subquery.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from textwrap import indent


def statement_for(job: Callable) -> str | None:
    """Return the expanded query for a job with default arguments, or None if it has no SQL form."""
    if not job.__module__.startswith("swapshelf."):
        return None
    package = job.__module__.split(".")[1]
    return (
        _expand_template(package, job.__name__)
        if _file(package, job.__name__).is_file()
        else None
    )


def _file(package: str, name: str):
    return files(f"swapshelf.{package}") / "sql" / f"{name}.sql"


def _expand_template(package: str, name: str) -> str:
    template = _file(package, name).read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)/(\w+)\}\}", _subquery, template)


def _subquery(match: re.Match) -> str:
    return "(\n" + indent(_expand_template(*match.groups()), "    ") + ")"
