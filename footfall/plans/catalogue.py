"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    batch,
    behaviour,
    drills,
    estimates,
    intake,
    learning,
    live,
    mining,
    quality,
    serving,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        intake,
        live,
        drills,
        batch,
        serving,
        behaviour,
        mining,
        quality,
        estimates,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
