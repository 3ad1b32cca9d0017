"""The reports by name: the public functions of every package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfledger.assortment import queries as assortment
from shelfledger.dashboard import queries as dashboard
from shelfledger.deliveries import queries as deliveries
from shelfledger.gold import queries as gold
from shelfledger.incremental import queries as incremental
from shelfledger.inventory import queries as inventory
from shelfledger.models import queries as models
from shelfledger.plans import queries as plans
from shelfledger.pricing import queries as pricing
from shelfledger.purchasing import queries as purchasing
from shelfledger.quality import queries as quality
from shelfledger.silver import queries as silver
from shelfledger.sketches import queries as sketches
from shelfledger.trends import queries as trends

# A report takes a session and a folder of tables.
Report = Callable[[SparkSession, str], DataFrame]

_ETL_MODULES = (plans, silver, gold, dashboard, deliveries, incremental, quality)
_ANALYSIS_MODULES = (
    pricing,
    purchasing,
    inventory,
    trends,
    assortment,
    sketches,
    models,
)

REPORTS: dict[str, Report] = {
    name: function
    for module in (*_ETL_MODULES, *_ANALYSIS_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
