"""Calendar helpers for zone-less order times.

Order feeds carry their time as text in the local clock of the shop, for example
``2018-03-05T07:08:09`` or ``2018-03-05T07:08:09.123``. These helpers turn that text into a
``timestamp_ntz`` value once and derive calendar labels from it without any time-zone shift,
so a session time zone with daylight saving never moves an order to another hour or day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text form: yyyy-MM-ddTHH:mm:ss with an optional fraction of 1 to 9 digits.
LOCAL_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_datetime(text: Column | str) -> Column:
    """Parse order-time text into ``timestamp_ntz``; anything else becomes null.

    The shape check rejects other layouts (day-first, space separator, padding), and the
    cast rejects impossible values such as February 30 or hour 24. Nothing here throws, so a
    malformed row never fails a job.
    """
    t = _col(text)
    return F.when(t.rlike(LOCAL_DATETIME_PATTERN), t.try_cast("timestamp_ntz"))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, ``Monday`` .. ``Sunday``."""
    return F.date_format(_col(ts), "EEEE")


def month_name(ts: Column | str) -> Column:
    """Full English month name, ``January`` .. ``December``."""
    return F.date_format(_col(ts), "MMMM")


def hour_label(ts: Column | str) -> Column:
    """Two-digit hour of day, ``"00"`` .. ``"23"``, read from the value's own clock."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def month_start(ts: Column | str) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def minus_months(ts: Column | str, months: int) -> Column:
    """Calendar subtraction that keeps the time of day and clamps to the month's last day."""
    return _col(ts) - F.make_ym_interval(F.lit(0), F.lit(int(months)))
