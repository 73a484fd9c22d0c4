"""Column functions for cleaning listing fields."""

from marquee.functions.fields import (
    clean_text,
    decode_json_list,
    directors_segment,
    distinct_items,
    is_blank,
    labelled_segment,
    like_pattern,
    list_to_json,
    parse_credits,
    parse_millions,
    stars_segment,
    strip_space,
    to_double,
    to_int,
    trim_items,
    year_span,
)

__all__ = [
    "directors_segment",
    "distinct_items",
    "is_blank",
    "like_pattern",
    "list_to_json",
    "stars_segment",
    "strip_space",
    "to_double",
    "to_int",
    "trim_items",
]
