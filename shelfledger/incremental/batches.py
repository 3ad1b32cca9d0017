"""Split historical data into batches for a backfill."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, collect_set, lit, trunc


def quarterly_batches(raw: DataFrame) -> list[DataFrame]:
    """Split rows by calendar quarter of ``loaded_at``, oldest first, using filters that push down to the scan."""
    quarters = raw.agg(
        collect_set(trunc(col("loaded_at").cast("date"), "quarter"))
    ).first()[0]
    bounds = ((lit(start), add_months(lit(start), 3)) for start in sorted(quarters))
    loaded_at = col("loaded_at")
    return [
        raw.filter(
            (loaded_at >= start.cast("timestamp_ntz"))
            & (loaded_at < end.cast("timestamp_ntz"))
        )
        for start, end in bounds
    ]
