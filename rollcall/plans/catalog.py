"""Finding plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import (
    audience,
    consuming,
    learning,
    live,
    monitoring,
    producing,
    quality,
    stores,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    consuming,
    producing,
    live,
    stores,
    quality,
    monitoring,
    audience,
    learning,
)


def discover_plans() -> dict[str, Plan]:
    """Every public function that a plan module defines."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plan_options(plan: Plan) -> dict[str, object]:
    """The arguments that a plan takes after the session and the data folder, with their defaults."""
    _, _, *options = inspect.signature(plan).parameters.values()
    return {option.name: option.default for option in options}
