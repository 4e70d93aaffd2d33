"""Column expressions shared by the operators."""

from tessitura.functions.cleaning import (
    clean_number,
    finite_or_zero,
    null_nan_to_zero,
    text_or_empty,
)
from tessitura.functions.nearest import nearest_1d, nearest_2d, nearest_by_run
from tessitura.functions.parsing import file_kind, parse_double, parse_float, parse_int

__all__ = [
    "clean_number",
    "file_kind",
    "finite_or_zero",
    "nearest_1d",
    "nearest_2d",
    "nearest_by_run",
    "null_nan_to_zero",
    "parse_double",
    "parse_float",
    "parse_int",
    "text_or_empty",
]
