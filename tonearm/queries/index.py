"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tonearm.queries import (
    audience,
    audits,
    bronze,
    gold,
    listening,
    live,
    maintenance,
    models,
    playback,
    predictions,
    silver,
)

_JOB_MODULES = (bronze, silver, gold, models, maintenance, live)
_REPORT_MODULES = (listening, playback, audience, audits, predictions)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (*_JOB_MODULES, *_REPORT_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
