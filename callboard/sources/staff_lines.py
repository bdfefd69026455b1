"""Parse a staff export kept as raw text lines into typed rows, quarantining bad lines.

A record is four comma-separated fields. A field that starts with a double quote runs to the
next lone quote, a doubled quote inside stands for one quote, and the closing quote must be
followed by a comma or the end of the line. Splitting is done with regular expressions inside
Spark (``rlike``, ``regexp_extract_all``, ``transform``), so lines are parsed where they are
stored and never pass through Python.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The header line of a staff export.
STAFF_HEADER = "id,name,address,sales_amount"

# A quoted field: runs of other characters between doubled quotes, written so that the regex
# engine loops instead of recursing per character (long fields cannot overflow its stack).
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^,"][^,]*+'
# One field after its leading comma; applied to "," + line, so every match is non-empty and the
# matches are found one after another, with no repetition over the fields inside one pattern.
_EACH_FIELD = rf",({_QUOTED}|{_PLAIN}|)(?=,|$)"

QUARANTINE_REASONS = ("unbalanced_quotes", "wrong_field_count", "id_not_integer", "id_out_of_range")


class StaffLines(NamedTuple):
    """Parsed records and the lines set aside with the reason."""

    records: DataFrame
    quarantine: DataFrame


def _unquote(field):
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).when(field == F.lit(""), F.lit(None).cast("string")).otherwise(field)


def parse_staff_lines(lines: DataFrame) -> StaffLines:
    """Split export lines (``line_no``, ``line``) into ``line_no, id, name, address,
    sales_amount`` records.

    Header lines and blank lines are skipped. A line is valid when it splits into exactly four
    fields and the first is an optional minus and digits that fit a signed 64-bit integer;
    other lines go to the quarantine with ``line_no``, ``line`` and a ``reason``. Texts keep
    case, edge spaces and Unicode; an empty unquoted field is null, ``""`` is an empty text.
    Repeated lines each give a row.
    """
    content = lines.where((F.col("line") != F.lit(STAFF_HEADER)) & ~F.col("line").rlike(r"^\s*$"))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_EACH_FIELD), 1)
    parsed = content.select("line_no", "line", raw.alias("__raw")).select(
        "line_no",
        "line",
        # Well quoted exactly when the fields found one after another cover the whole line.
        (F.array_join("__raw", ",") == F.col("line")).alias("__well_formed"),
        F.transform("__raw", _unquote).alias("__fields"),
    )
    id_text = F.col("__fields")[0]
    reason = (
        F.when(~F.col("__well_formed"), F.lit("unbalanced_quotes"))
        .when(F.size("__fields") != 4, F.lit("wrong_field_count"))
        .when(~F.coalesce(id_text.rlike(r"^-?[0-9]+$"), F.lit(False)), F.lit("id_not_integer"))
        .when(id_text.try_cast("bigint").isNull(), F.lit("id_out_of_range"))
    )
    checked = parsed.withColumn("reason", reason)
    records = checked.where(F.col("reason").isNull()).select(
        "line_no",
        id_text.cast("bigint").alias("id"),
        F.col("__fields")[1].alias("name"),
        F.col("__fields")[2].alias("address"),
        F.col("__fields")[3].alias("sales_amount"),
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return StaffLines(records, quarantine)
