"""Rows the feature jobs must leave out, with the reason for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentsignal.functions.columns import created_valid, label_recognized

REASONS = ("description_null", "created_invalid", "label_unrecognized")


def problems(df: DataFrame, source: str, check_label: bool) -> DataFrame:
    """(source, row_id, reason) for every problem of every row; clean rows give none."""
    reasons = [
        F.when(F.col("description").isNull(), F.lit("description_null")),
        F.when(~created_valid("created"), F.lit("created_invalid")),
    ]
    if check_label:
        reasons.append(F.when(~label_recognized("interest_level"), F.lit("label_unrecognized")))
    listed = F.filter(F.array(*reasons), lambda r: r.isNotNull())
    return df.select(F.lit(source).alias("source"), "row_id", F.explode(listed).alias("reason"))
