"""What the next staff export would change in the current profiles."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.sources.staff_lines import parse_staff_lines

COLUMNS = ("name", "address", "sales_amount")


class ExportChanges(NamedTuple):
    """Employees that differ, and the export lines set aside with the reason."""

    changes: DataFrame
    quarantine: DataFrame


def compare_staff_export(lines: DataFrame, staff_profiles: DataFrame) -> ExportChanges:
    """One row for each id whose distinct rows differ between the export and the profiles.

    ``change`` is ``new``, ``gone`` or ``changed``; for changed ids ``name_changed``,
    ``address_changed`` and ``sales_amount_changed`` tell whether the column's values differ. Texts
    are compared exactly, an empty text counts as null, and nulls are equal. Order and repeated
    rows don't matter.
    """
    export = parse_staff_lines(lines)
    texts = [F.nullif(F.col(column), F.lit("")).alias(column) for column in COLUMNS]
    both = export.records.select("id", *texts, F.lit(True).alias("in_export")).union(
        staff_profiles.select("id", *texts, F.lit(False))
    )
    # Whole rows and the values of each column, with the sides that have them, in one aggregation.
    sets = [["id", *COLUMNS], *(["id", column] for column in COLUMNS)]
    left_out = [F.grouping(column).alias(f"without_{column}") for column in COLUMNS]
    values = both.groupingSets(sets, "id", *COLUMNS).agg(
        *left_out, F.bool_or("in_export").alias("new"), F.bool_or(~F.col("in_export")).alias("old")
    )
    one_sided = ~(F.col("new") & F.col("old"))
    kept = {column: F.col(f"without_{column}") == 0 for column in COLUMNS}
    whole = kept["name"] & kept["address"]
    per_id = values.groupBy("id").agg(
        F.bool_or("new").alias("new"),
        F.bool_or("old").alias("old"),
        F.bool_or(whole & one_sided).alias("differs"),
        *(F.bool_or(kept[column] & ~whole & one_sided).alias(column) for column in COLUMNS),
    )
    change = F.when(~F.col("old"), "new").when(~F.col("new"), "gone").otherwise("changed")
    in_both = F.col("new") & F.col("old")
    changes = per_id.where("differs").select(
        "id", change.alias("change"), *(F.when(in_both, F.col(column)).alias(f"{column}_changed") for column in COLUMNS)
    )
    return ExportChanges(changes, export.quarantine)
