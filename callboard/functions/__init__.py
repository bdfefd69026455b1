"""Column expressions used by the reports. All are Spark built-ins, so they stay in codegen."""

from callboard.functions.columns import (
    AMOUNT_TYPE,
    ZIP_PATTERN,
    clean_address,
    extract_zip,
    fixed_percent_text,
    fused_address,
    money_text,
    parse_amount,
    percent_label,
    ratio,
    rounded_ratio,
    rounded_ratio_decimal,
    strip_edges,
)

__all__ = [
    "AMOUNT_TYPE",
    "ZIP_PATTERN",
    "clean_address",
    "extract_zip",
    "fixed_percent_text",
    "fused_address",
    "money_text",
    "parse_amount",
    "percent_label",
    "ratio",
    "rounded_ratio",
    "rounded_ratio_decimal",
    "strip_edges",
]
