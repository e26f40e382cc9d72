"""Readers, declared schemas and input clean-up."""

from playcf.sources.feeds import clean_links, current_preferences
from playcf.sources.tables import read_play_log, read_table
from playcf.sources.usage_log import classify_usage_log, read_usage_log, valid_usage

__all__ = [
    "classify_usage_log",
    "clean_links",
    "current_preferences",
    "read_play_log",
    "read_table",
    "read_usage_log",
    "valid_usage",
]
