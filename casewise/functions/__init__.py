"""Column expressions shared by all operators."""

from casewise.functions.codes import (
    KEY_SPACE_CLASS,
    NUMBER_PATTERN,
    clean_key,
    code_expr,
    code_of,
    finite_or_null,
    has_other_space,
    number_expr,
    number_of,
    text_to_number,
    trim_space,
    truncate_to_int,
)

__all__ = [
    "KEY_SPACE_CLASS",
    "NUMBER_PATTERN",
    "clean_key",
    "code_expr",
    "code_of",
    "finite_or_null",
    "has_other_space",
    "number_expr",
    "number_of",
    "text_to_number",
    "trim_space",
    "truncate_to_int",
]
