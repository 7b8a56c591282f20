"""Column expressions shared by the readers and the reports."""

from flightlens.functions.parsing import finite_decimal, is_header_line, not_header_line, whole_number
from flightlens.functions.seasons import SEASONS, season_id_of, season_of

__all__ = [
    "SEASONS",
    "finite_decimal",
    "is_header_line",
    "not_header_line",
    "season_id_of",
    "season_of",
    "whole_number",
]
