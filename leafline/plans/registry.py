"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leafline.plans import (
    catalog,
    charts,
    drought,
    history,
    models,
    quality,
    streams,
    timeline,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            catalog,
            timeline,
            quality,
            charts,
            history,
            drought,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
