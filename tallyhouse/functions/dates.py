"""Date keys, fiscal labels and the reporting calendar."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def month_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return F.months_between(month_start(end), month_start(start)).cast("int")


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_key_to_month_start(key: ColumnOrName) -> Column:
    """Return the first day of the month for a YYYYMMDD date key."""
    key = as_column(key)
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, F.lit(1)
    )


def fiscal_quarter_label(date_col: ColumnOrName) -> Column:
    """Return a label such as FY2024-Q1. The fiscal year matches the calendar year."""
    return F.format_string("FY%s-Q%s", F.year(date_col), F.quarter(date_col))


def calendar_parts(date_col: ColumnOrName) -> list[Column]:
    """Extract the calendar year (not the ISO week-based year), quarter, month and ISO week."""
    return [
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        F.weekofyear(date_col).alias("week"),
    ]


def wall_clock(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range for reporting."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"calendar ends ({self.last_day}) before it starts ({self.first_day})"
            )

    @property
    def first_month(self) -> date:
        return self.first_day.replace(day=1)

    @property
    def last_month(self) -> date:
        return self.last_day.replace(day=1)

    def covers(self, date_col: ColumnOrName) -> Column:
        return as_column(date_col).between(F.lit(self.first_day), F.lit(self.last_day))

    def date_id(self, date_col: ColumnOrName) -> Column:
        """Compute the date dimension key without a join; null for dates outside the calendar."""
        return F.when(self.covers(date_col), date_key(date_col))

    def days(self) -> Column:
        """Return an array of all dates in the calendar."""
        return F.sequence(F.lit(self.first_day), F.lit(self.last_day))

    def months(self, since: ColumnOrName | None = None) -> Column:
        """Return an array of month start dates, beginning at the month ``since`` if given."""
        start_month = F.lit(self.first_month) if since is None else since
        return F.sequence(
            start_month, F.lit(self.last_month), F.expr("INTERVAL 1 MONTH")
        )
