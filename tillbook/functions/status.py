"""Citizenship status text to employment-form checkbox."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import blank_if_null, col_or_name

# Ordered substring rules (lower case) and the checkbox each selects; the first
# rule whose text occurs in the lower-cased status wins.
STATUS_RULES = [
    ("citizen of the united states", "CB_1"),
    ("noncitizen national", "CB_2"),
    ("lawful permanent resident", "CB_3"),
    ("authorized to work", "CB_4"),
]
# Checkbox used when no rule matches (also for an empty status).
DEFAULT_STATUS_CODE = "CB_1"


def status_code(c, rules=STATUS_RULES, default: str = DEFAULT_STATUS_CODE) -> Column:
    text = F.lower(blank_if_null(col_or_name(c)))
    expr = None
    for needle, code in rules:
        cond = text.contains(needle)
        expr = F.when(cond, code) if expr is None else expr.when(cond, code)
    return expr.otherwise(default)


def status_matched(c, rules=STATUS_RULES) -> Column:
    text = F.lower(blank_if_null(col_or_name(c)))
    matched = F.lit(False)
    for needle, _ in rules:
        matched = matched | text.contains(needle)
    return matched
