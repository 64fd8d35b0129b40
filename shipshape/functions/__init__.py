"""Column expressions shared by the jobs; all are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from shipshape.functions.measures import (backorder_quantity, date_key, days_late,
                                          delivery_date, is_in_full, is_on_time,
                                          is_otif, total_line_value)
from shipshape.functions.rates import exact_pct, hundredths_to_pct
from shipshape.functions.names import matches_all, matches_pattern, name_key
from shipshape.functions.calendar import week_of_year_sunday, month_start

__all__ = [
    "backorder_quantity", "date_key", "days_late", "delivery_date", "is_in_full",
    "is_on_time", "is_otif", "total_line_value", "exact_pct", "hundredths_to_pct",
    "matches_all", "matches_pattern", "name_key", "week_of_year_sunday", "month_start",
]
