"""Build entire layers from a directory of raw tables. Unspecified locations default to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.gold.tables import Gold, prior_and_current_subtotals
from shelfledger.plans.landing import load_landing_zone
from shelfledger.plans.release_diff import TABLE_KEYS, compare_releases
from shelfledger.silver.tables import Silver, StoredSilver
from shelfledger.sources.extracts import RawTables
from shelfledger.sources.scratch import materialize
from shelfledger.sources.stores import CatalogStore, FolderStore, TableCache

# By default, the current release is the one built after the third quarter of the fiscal year.
RELEASE_DATE = date(2024, 10, 1)
