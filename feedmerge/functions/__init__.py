"""Column expressions.  Each returns a native Spark ``Column`` so it stays inside
whole-stage code generation; none of them calls Python per row."""

from feedmerge.functions.casts import lenient_cast, parse_int_text
from feedmerge.functions.dates import period_from_file_name, utc_date, days_between
from feedmerge.functions.metrics import add_derived_metrics, roi, total_cost, worldwide_gross
from feedmerge.functions.titles import entity_key, normalise_title, normalise_text

__all__ = [
    "add_derived_metrics",
    "days_between",
    "entity_key",
    "lenient_cast",
    "normalise_text",
    "normalise_title",
    "parse_int_text",
    "period_from_file_name",
    "roi",
    "total_cost",
    "utc_date",
    "worldwide_gross",
]
