"""Column helpers shared by the reports: exact ratios, sort orders, status tests and copy removal."""

from plant_analytics.functions.copies import once_per_key
from plant_analytics.functions.ordering import asc, desc
from plant_analytics.functions.ratios import exact_mean, exact_quotient, limit_value, pct, raw_pct, round_money
from plant_analytics.functions.statuses import clean_label, is_late_purchase

__all__ = [
    "asc",
    "clean_label",
    "desc",
    "exact_mean",
    "exact_quotient",
    "is_late_purchase",
    "limit_value",
    "once_per_key",
    "pct",
    "raw_pct",
    "round_money",
]
