"""Reporting periods."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both endpoints."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"A period cannot end on {self.last_day}, before it starts on {self.first_day}"
            )

    @classmethod
    def year(cls, year: int) -> Self:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def parse(cls, text: str) -> Self:
        """A year such as ``2025``, or two days such as ``2025-01-01..2025-03-31``."""
        start, separator, end = text.partition("..")
        return (
            cls(date.fromisoformat(start), date.fromisoformat(end))
            if separator
            else cls.year(int(text))
        )

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def contains(self, date_column: str) -> Column:
        """Check whether ``date_column`` falls within the period. Return null for null dates."""
        return col(date_column).between(self.first_day, self.last_day)


# Default reporting period.
BUSINESS_YEAR = Period.year(2024)


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_column, "month")
