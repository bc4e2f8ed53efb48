"""Scalar column functions: parsers, predicates and list handling."""

from panelprep.functions.parse import (
    decimal_or_null,
    CODE_PATTERN,
    DECIMAL_PATTERN,
    DURATION_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    duration_months,
    finite,
    in_range,
    is_code,
    only_chars,
    read_plain_decimal,
    list_length,
    list_slot_from_end,
    map_values,
    null_if_missing,
    null_sentinels,
    null_unless_match,
    parse_dirty_number,
    read_number,
    split_list,
    strip_char,
    strip_prefix,
    to_long,
)

__all__ = [
    "decimal_or_null",
    "CODE_PATTERN",
    "DECIMAL_PATTERN",
    "DURATION_PATTERN",
    "PLAIN_DECIMAL_PATTERN",
    "duration_months",
    "finite",
    "in_range",
    "is_code",
    "only_chars",
    "read_plain_decimal",
    "list_length",
    "list_slot_from_end",
    "map_values",
    "null_if_missing",
    "null_sentinels",
    "null_unless_match",
    "parse_dirty_number",
    "read_number",
    "split_list",
    "strip_char",
    "strip_prefix",
    "to_long",
]
