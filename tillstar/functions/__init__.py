"""Column expressions: lenient parsing, calendar attributes, exact money."""

from tillstar.functions.dates import (calendar_columns, day_of_week, half_of_year, is_weekend,
                                      month_start, parse_order_date, season, week_start)
from tillstar.functions.numbers import (as_double, digits_or_zero, parse_int, parse_long,
                                        pct_change, round_cents)

__all__ = [
    "as_double", "calendar_columns", "day_of_week", "digits_or_zero", "half_of_year",
    "is_weekend", "month_start", "parse_int", "parse_long", "parse_order_date", "pct_change",
    "round_cents", "season", "week_start",
]
