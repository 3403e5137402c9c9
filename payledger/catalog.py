"""Registry of built-in queries by name. Each takes a Spark session and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from payledger.extracts import queries as extracts
from payledger.importing import queries as importing
from payledger.intake import queries as intake
from payledger.models import queries as models
from payledger.plans import queries as plans
from payledger.reports import queries as reports
from payledger.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (extracts, intake, importing, plans, streaming, reports, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
