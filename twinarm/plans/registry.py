"""Registry of plan functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from twinarm.plans import (
    audits,
    estimates,
    export_lines,
    feeds,
    follow_up,
    inference,
    models,
    preparation,
    reports,
    summaries,
)

_PLAN_MODULES = (
    export_lines,
    preparation,
    audits,
    reports,
    summaries,
    inference,
    models,
    follow_up,
    estimates,
    feeds,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
