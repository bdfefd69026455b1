"""Reading the inputs and writing the reports."""

from callboard.sources.csv import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    InputMissingError,
    Report,
    read_report,
    read_typed_csv,
    scan_csv,
    write_csv,
    write_reports,
    write_single_csv,
)
from callboard.sources.staff_lines import STAFF_HEADER, StaffLines, parse_staff_lines
from callboard.sources.tables import Inputs, input_row_counts, load_inputs, read_inputs, read_table

__all__ = [
    "READ_OPTIONS",
    "STAFF_HEADER",
    "WRITE_OPTIONS",
    "InputMissingError",
    "Inputs",
    "Report",
    "StaffLines",
    "input_row_counts",
    "load_inputs",
    "parse_staff_lines",
    "read_inputs",
    "read_report",
    "read_table",
    "read_typed_csv",
    "scan_csv",
    "write_csv",
    "write_reports",
    "write_single_csv",
]
