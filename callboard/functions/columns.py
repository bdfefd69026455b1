"""Scalar column expressions: amounts, zip codes, addresses, ratios and labels.

Each function takes and returns ``Column`` objects (or column names), so callers compose them
inside one ``select`` and Spark evaluates them in generated code, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

# Money as the reports show it: two decimals, up to sixteen integer digits.
AMOUNT_TYPE = DecimalType(18, 2)

# A Dutch zip code inside a packed address: four digits, one white-space character and two
# word characters, with a word boundary on each side; in the usual notation \b\d{4}\s\w{2}\b.
# The boundaries are spelled as ASCII look-arounds because Java's \b also treats accented
# letters as word characters, while \w here means A-Z, a-z, 0-9 and underscore only.
ZIP_PATTERN = r"(?<![A-Za-z0-9_])[0-9]{4}\s[A-Za-z0-9_]{2}(?![A-Za-z0-9_])"

# Exact integers for ratio arithmetic: every bigint fits in twenty digits.
_COUNT_TYPE = DecimalType(20, 0)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: ColumnOrName) -> Column:
    """Remove white space at both ends of a text: ASCII spaces, tabs, line breaks, vertical
    tabs and form feeds. Other Unicode spaces (no-break space, next line) are kept, so such a
    text is not read as a number."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_amount(c: ColumnOrName, max_decimals: int | None = None) -> Column:
    """Read exported money text as ``decimal(18,2)``, or null when it is not a plain number.

    The text, without edge white space, must be an optional minus, digits and optionally a
    point followed by digits (at most ``max_decimals`` of them when given). Anything else,
    such as ``n/a``, ``1,250.00``, ``12.345,67`` or an empty text, gives null, as does a
    number too large for the type.
    """
    text = strip_edges(c)
    fraction = r"[0-9]+" if max_decimals is None else r"[0-9]{1,%d}" % max_decimals
    valid = text.rlike(r"^-?[0-9]+(\.%s)?$" % fraction)
    return F.when(valid, text.try_cast(AMOUNT_TYPE))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as an unrounded double; null on a zero or null."""
    num = _col(numerator).cast("double")
    if scale != 1.0:
        num = num * F.lit(scale)
    return F.try_divide(num, _col(denominator).cast("double"))


def rounded_ratio_decimal(numerator: ColumnOrName, denominator: ColumnOrName, percent: bool = False) -> Column:
    """The exact fraction ``numerator / denominator`` (times 100 when ``percent``), rounded half
    away from zero to two decimals, as a decimal with scale 2.

    The division runs on decimals, not doubles, so a fraction such as 23/40 = 0.575 rounds to
    0.58 as written, never to the nearest binary value. Null when either count is null or the
    denominator is zero.
    """
    num = _col(numerator).cast(_COUNT_TYPE)
    if percent:
        num = num * F.lit(100).cast(DecimalType(3, 0))
    return F.round(F.try_divide(num, _col(denominator).cast(_COUNT_TYPE)), 2)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName, percent: bool = False) -> Column:
    """``rounded_ratio_decimal`` returned as a double."""
    return rounded_ratio_decimal(numerator, denominator, percent).cast("double")


def percent_label(value: ColumnOrName) -> Column:
    """A two-decimal number as the shortest text with at least one fraction digit, then ``%``:
    70.5 gives ``70.5%``, 70 gives ``70.0%``, 33.33 gives ``33.33%``. Null stays null.

    Works on the decimal text, so large values never switch to exponent notation.
    """
    text = _col(value).cast(DecimalType(38, 2)).cast("string")
    return F.concat(F.regexp_replace(text, r"(\.[0-9])0$", "$1"), F.lit("%"))


def fixed_percent_text(value: ColumnOrName) -> Column:
    """A number as text with exactly two decimals and a ``%`` sign: ``70.50%``, ``100.00%``."""
    return F.concat(F.round(_col(value).cast(DecimalType(38, 2)), 2).cast("string"), F.lit("%"))


def money_text(value: ColumnOrName) -> Column:
    """Money as readable text: thousands separated by commas and two decimals, such as
    ``12,525,434.30`` or ``-1,234.50``."""
    return F.format_number(_col(value), 2)


def extract_zip(address: ColumnOrName, pattern: str = ZIP_PATTERN) -> Column:
    """The leftmost zip code in a packed address, case kept; empty text when there is none and
    null when the address is null."""
    return F.regexp_extract(_col(address), pattern, 0)


def _without_zip_and_quotes(address: ColumnOrName, pattern: str) -> Column:
    return F.regexp_replace(F.regexp_replace(_col(address), pattern, ""), '"', "")


def clean_address(address: ColumnOrName, pattern: str = ZIP_PATTERN, separator: str = ", ") -> Column:
    """The address without zip codes and quotes, with tidy commas.

    Removes every zip, then every double quote, then white space and commas at both ends; each
    remaining run of white space and commas that holds a comma becomes ``separator``. So
    ``Laan 12, 1234 AB, Stad`` gives ``Laan 12, Stad`` and street, number and city stay apart.
    """
    text = _without_zip_and_quotes(address, pattern)
    text = F.regexp_replace(text, r"^[\s,]+|[\s,]+$", "")
    return F.regexp_replace(text, r"[\s,]*,[\s,]*", separator.replace("\\", "\\\\").replace("$", "\\$"))


def fused_address(address: ColumnOrName, pattern: str = ZIP_PATTERN) -> Column:
    """The address cleaned the legacy way: zips and quotes removed, then every
    comma deleted together with the white space around it, which fuses a house number with the
    city (``Laan 12, 1234 AB, Stad`` gives ``Laan 12Stad``)."""
    return F.regexp_replace(_without_zip_and_quotes(address, pattern), r"\s*,\s*", "")
