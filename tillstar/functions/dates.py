"""Order-date parsing and calendar attributes, all JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading year-month-day after optional spaces; trailing text (a time suffix,
# say) is ignored, as a lenient date parser does.
_LEADING_YMD = r"^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"

# Month numbers of each season, in report order.
SEASONS = (("Spring", (3, 4, 5)), ("Summer", (6, 7, 8)), ("Fall", (9, 10, 11)),
           ("Winter", (12, 1, 2)))
SEASON_ORDER = (None, "Spring", "Summer", "Fall", "Winter")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text) -> Column:
    """Date from the leading ``yyyy-m-d`` of the text; NULL if absent or not a real day."""
    ymd = F.regexp_extract(_col(text), _LEADING_YMD, 1)
    return F.try_to_date(F.nullif(ymd, F.lit("")), "yyyy-M-d")


def day_of_week(date) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_col(date))


def is_weekend(date) -> Column:
    return day_of_week(date).isin(1, 7)


def season(date) -> Column:
    """Season name of the month; NULL for a NULL date."""
    month = F.month(_col(date))
    expr = None
    for name, months in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_rank(season_col) -> Column:
    """Sort position of a season: NULL first, then Spring, Summer, Fall, Winter."""
    names = F.array(*[F.lit(name) for name in SEASON_ORDER[1:]])
    return F.coalesce(F.array_position(names, _col(season_col)), F.lit(0))


def half_of_year(date) -> Column:
    """1 for months 1-6, 2 for 7-12, NULL for a NULL date."""
    month = F.month(_col(date))
    return F.when(month <= 6, F.lit(1)).when(month > 6, F.lit(2))


def month_start(date) -> Column:
    return F.trunc(_col(date), "month")


def week_start(date) -> Column:
    """Monday of the date's week."""
    return F.date_trunc("week", _col(date)).cast("date")


def calendar_columns(date) -> list[Column]:
    """Year, quarter, month, weekday, weekend flag, season and half of a date."""
    d = _col(date)
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        day_of_week(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        season(d).alias("season"),
        half_of_year(d).alias("half"),
    ]
