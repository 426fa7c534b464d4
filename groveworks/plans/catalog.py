"""Catalog of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from groveworks.plans import (
    features,
    loading,
    metrics,
    production,
    streams,
    tracking,
    training,
)

MODULES = (loading, features, training, production, metrics, tracking, streams)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def writes_tables(name: str) -> bool:
    """Return whether the plan takes an `output` location."""
    return "output" in inspect.signature(PLANS[name]).parameters
