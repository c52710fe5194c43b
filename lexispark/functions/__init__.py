"""Column expressions shared by the operators."""

from lexispark.functions.labels import cultural_flag, difficulty_tier, tier_position
from lexispark.functions.text import (
    LETTER_RUNS,
    TOKEN,
    WHITESPACE_CLASS,
    guide_entry,
    guide_heading,
    title_case,
    token_count,
)

__all__ = [
    "LETTER_RUNS",
    "TOKEN",
    "WHITESPACE_CLASS",
    "cultural_flag",
    "difficulty_tier",
    "guide_entry",
    "guide_heading",
    "tier_position",
    "title_case",
    "token_count",
]
