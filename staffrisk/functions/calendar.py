"""Calendar instants used by the yearly and monthly reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default span of the panel and the yearly reports; the last year is the one scored.
FIRST_YEAR = 2018
LAST_YEAR = 2024


def _lit(v):
    return F.lit(v) if isinstance(v, int) else (F.col(v) if isinstance(v, str) else v)


def instant(year, month, day) -> Column:
    """00:00 on the given day as timestamp_ntz."""
    z = F.lit(0)
    return F.make_timestamp_ntz(_lit(year), _lit(month), _lit(day), z, z, z)


def year_end(year) -> Column:
    """00:00 on 31 December of ``year``."""
    return instant(year, 12, 31)


def year_start(year) -> Column:
    return instant(year, 1, 1)


def month_start(ts) -> Column:
    """First day at 00:00 of the month holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("month", ts).cast("timestamp_ntz")


def whole_days(start, end) -> Column:
    """Whole calendar days from ``start`` to ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s))
