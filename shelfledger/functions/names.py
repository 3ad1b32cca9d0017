"""Snake-case normalization of column names in DataFrame schemas and in headers stored as data."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, when

# CamelCase word boundaries where an underscore is inserted, applied in order: before a capitalized
# word, then between a lowercase letter or digit and an uppercase letter.
WORD_BOUNDARY_PATTERNS = ("(?s)(.)([A-Z][a-z]+)", "([a-z0-9])([A-Z])")

# This prefix marks the source system's technical columns, whose names are left unchanged.
TECHNICAL_PREFIX = "_"


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``PONumber`` to ``po_number`` and ``onHand`` to ``on_hand``."""
    if name.startswith(TECHNICAL_PREFIX):
        return name
    for pattern in WORD_BOUNDARY_PATTERNS:
        name = re.sub(pattern, r"\1_\2", name)
    return name.lower().strip()


def snake_case_text(name: Column) -> Column:
    """Apply the :func:`snake_case` conversion to the values of a string column."""
    underscored = name
    for pattern in WORD_BOUNDARY_PATTERNS:
        underscored = regexp_replace(underscored, pattern, "$1_$2")
    trimmed = regexp_replace(lower(underscored), r"(?U)\A\s+|\s+\z", "")
    return when(name.startswith(TECHNICAL_PREFIX), name).otherwise(trimmed)


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, so it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"
