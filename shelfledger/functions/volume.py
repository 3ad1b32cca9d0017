"""Derive litres per unit from the free-text bottle size."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, upper, when

# Maps substrings of the uppercased size to litres. Order matters: the first match is used.
LITRES_BY_SIZE_TEXT = {
    "1.75L": 1.75,
    "1750": 1.75,
    "1L": 1.0,
    "1000": 1.0,
    "750": 0.75,
    "500": 0.5,
    "375": 0.375,
    "200": 0.2,
    "100": 0.1,
}
STANDARD_BOTTLE_LITRES = 0.75


def litres_per_unit(size: Column | str) -> Column:
    """Return the unit volume in litres, defaulting to a standard bottle for unknown sizes. Pack counts are ignored."""
    size_upper = upper(size)
    matches = [
        when(size_upper.contains(substring), litres)
        for substring, litres in LITRES_BY_SIZE_TEXT.items()
    ]
    return coalesce(*matches, lit(STANDARD_BOTTLE_LITRES))
