"""Job registry. A job is a public function whose first parameters are `spark` and `source`."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "catalog.jobs",
    "desk.listings",
    "desk.lookups",
    "desk.summaries",
    "estimates.jobs",
    "insights.jobs",
    "integrity.jobs",
    "ledger.jobs",
    "loading.jobs",
    "loading.previews",
    "models.jobs",
    "networks.jobs",
    "plans.daily_run",
    "plans.diff",
    "plans.install",
    "plans.layout",
    "plans.publish",
    "plans.sql_desk",
    "reports.jobs",
    "streaming.additions",
    "streaming.admission",
    "streaming.alerts",
    "streaming.mirror",
    "streaming.pickups",
    "streaming.postings",
    "streaming.totals",
    "streaming.visits",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return discover_jobs(*(import_module(f"swapshelf.{name}") for name in _JOB_MODULES))


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
