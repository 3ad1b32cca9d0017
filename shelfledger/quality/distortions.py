"""Impact of two known gold simplifications on dashboard totals: retained duplicates and estimated volumes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    regexp_extract,
    trim,
    upper,
    when,
)

from shelfledger.functions.money import (
    to_exact,
    extended_amount,
    extended_sum,
    or_zero,
    reported,
    round_to_double,
)
from shelfledger.functions.periods import month_start
from shelfledger.functions.volume import litres_per_unit
from shelfledger.sources.extracts import SALES

# Matches size labels such as "187ML 4 PK": an optional amount, a unit and an optional pack count.
_SIZE_LABEL_PATTERN = r"\A([0-9]{1,5}(?:\.[0-9]{1,4})?)? *(ML|LITER|LITRE|LTR|L|OZ)(?: +([0-9]{1,3}) *PK)?\z"

# Litres per unit of measure. The ounce is the US fluid ounce.
_LITRES_PER_UNIT = {
    "ML": "0.001",
    "L": "1",
    "LTR": "1",
    "LITER": "1",
    "LITRE": "1",
    "OZ": "0.0295735",
}


def find_suspected_resends(sales: DataFrame) -> DataFrame:
    """Summarize sales lines that duplicate a line ingested on an earlier day, per store and month.

    Silver does not deduplicate sales because they have no unique key and a real repeat sale can arrive
    late. These figures are therefore an upper bound on how much resends inflate reported sales.
    """
    load_counts = sales.groupBy(
        *SALES.required, col("loaded_at").cast("date").alias("load_date")
    ).count()
    line_counts = load_counts.groupBy(*SALES.required).agg(
        F.sum("count").alias("rows"),
        (F.sum("count") - min_by("count", "load_date")).alias("later"),
    )
    return line_counts.groupBy(
        "store", month_start("sales_date").alias("month_start")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("later").alias("suspect_rows"),
        or_zero(F.sum(col("later") * col("sales_quantity"))).alias("suspect_units"),
        reported(extended_sum("sales_dollars", "later")).alias("suspect_revenue"),
    )


def _parse_litres(size_col: str) -> Column:
    """Parse a size label into litres, returning null if it is unparseable."""
    amount, unit, pack_count = (
        regexp_extract(upper(trim(size_col)), _SIZE_LABEL_PATTERN, group)
        for group in (1, 2, 3)
    )
    conversion_factor = coalesce(
        *(
            when(unit == name, Decimal(litres))
            for name, litres in _LITRES_PER_UNIT.items()
        )
    )
    one = lit(Decimal(1))
    return (
        coalesce(amount.try_cast("decimal(9,4)"), one)
        * conversion_factor
        * coalesce(pack_count.try_cast("decimal(3)"), one)
    )


def volume_errors(sales: DataFrame) -> DataFrame:
    """Compare the dashboard's volume heuristic with the labelled volume for each size, in litres.

    The heuristic treats a 50 mL miniature as a standard bottle and ignores pack counts.
    """
    units_by_size = sales.groupBy("size").agg(
        or_zero(F.sum("sales_quantity")).alias("units_sold")
    )
    rule_litres = litres_per_unit("size")
    label_litres = _parse_litres("size")
    return units_by_size.select(
        "size",
        "units_sold",
        rule_litres.cast("double").alias("rule_litres_per_unit"),
        label_litres.cast("double").alias("label_litres_per_unit"),
        round_to_double(extended_amount(rule_litres, "units_sold")).alias(
            "rule_volume"
        ),
        round_to_double(
            (to_exact(rule_litres) - to_exact(label_litres)) * col("units_sold")
        ).alias("overstated_volume"),
    )
