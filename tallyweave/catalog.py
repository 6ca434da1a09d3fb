"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweave.plans.bank import queries as bank
from tallyweave.plans.deliveries import queries as deliveries
from tallyweave.plans.market import queries as market
from tallyweave.plans.survey import queries as survey
from tallyweave.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (bank, deliveries, survey, market, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
