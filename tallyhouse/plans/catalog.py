"""Look up plans and their SQL definitions by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    audits,
    estimates,
    intake,
    live,
    modelling,
    results,
    roll,
    topics,
)

_PLAN_MODULES = (intake, live, results, topics, audits, roll, estimates, modelling)
_SQL_DIR = resources.files("tallyhouse.plans") / "sql"


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def writes_output(plan: Callable[..., DataFrame]) -> bool:
    """Return whether a plan takes an ``out_dir``, meaning it writes tables or topics."""
    return "out_dir" in inspect.signature(plan).parameters


def with_shared_views(query: str) -> str:
    """Prepend the views in ``shared_views.sql`` to make a DuckDB query self-contained."""
    shared_views_sql = (_SQL_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{shared_views_sql}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Load a self-contained DuckDB query for each plan that has a SQL definition."""
    files = {name: _SQL_DIR / f"{name}.sql" for name in get_all_plans()}
    return {
        name: with_shared_views(file.read_text(encoding="utf-8"))
        for name, file in files.items()
        if file.is_file()
    }
