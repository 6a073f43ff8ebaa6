"""Date helpers for day differences and month boundaries."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, trunc


def calendar_days(moment: Column, as_of: Column) -> Column:
    """Count calendar days from ``moment`` to the ``as_of`` date, ignoring the time of day."""
    return datediff(as_of, moment.cast("date"))


def elapsed_days(moment: Column, as_of: Column) -> Column:
    """Count days from ``moment`` to 00:00 on ``as_of``, floored: 18:00 the day before is 0, 10:00 that day is -1."""
    is_after_midnight = moment > moment.cast("date")
    return calendar_days(moment, as_of) - is_after_midnight.cast("int")


def truncate_to_month(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def month_starts(end_date: date, num_months: int) -> list[date]:
    """Return the first days of ``num_months`` consecutive months, ending with the month of ``end_date``."""
    end_month = end_date.year * 12 + end_date.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - num_months + 1, end_month + 1)
    ]
