"""Job registry: public functions in these modules whose first parameters are ``spark, data_dir``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from curbline.models import anomalies, classification, clustering, forecast, risk
from curbline.plans import (
    analyst,
    audits,
    cleaning,
    estimates,
    exports,
    feed,
    precincts,
    rankings,
    reconciliation,
    report,
    revenue,
    seasons,
    time_of_day,
    vehicles,
)
from curbline.streaming import feed as feed_streams
from curbline.streaming import spells
from curbline.streaming import tickets as ticket_streams

_MODULES = (
    report,
    exports,
    audits,
    cleaning,
    rankings,
    precincts,
    time_of_day,
    seasons,
    revenue,
    vehicles,
    estimates,
    feed,
    reconciliation,
    analyst,
    ticket_streams,
    feed_streams,
    spells,
    classification,
    clustering,
    forecast,
    risk,
    anomalies,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


JOBS = discover_jobs(*_MODULES)
