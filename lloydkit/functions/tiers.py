"""Dataset tier labels derived from a dataset file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier markers searched for in the base name, in this order, and the labels they give.
TIER_LABELS = [
    ("tier1", "Tier 1 (Small)"),
    ("tier2", "Tier 2 (Medium)"),
    ("tier3", "Tier 3 (Large)"),
]
NO_TIER = "N/A"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def tier_of(path: Column) -> Column:
    """First case-sensitive tier marker found in the base name, else 'N/A'."""
    b = base_name(path)
    expr = None
    for marker, label in TIER_LABELS:
        cond = b.contains(marker)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(NO_TIER))
