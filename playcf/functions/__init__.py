"""Column-expression helpers.  All of them compile to JVM expressions."""

from playcf.functions.dates import (
    compact_day,
    date_lit,
    day_cutoff,
    epoch_midnight,
    ingest_deadline,
)
from playcf.functions.llr import squash, with_g_squared
from playcf.functions.rounding import exact_sum_of_rounded, round_half_even

__all__ = [
    "compact_day",
    "date_lit",
    "day_cutoff",
    "epoch_midnight",
    "exact_sum_of_rounded",
    "ingest_deadline",
    "round_half_even",
    "squash",
    "with_g_squared",
]
