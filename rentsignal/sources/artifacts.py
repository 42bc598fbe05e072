"""Saving and loading fitted lookup tables and the vocabulary.

Tables are Parquet, so keys round-trip exactly whatever characters they
hold.  The older text form, one ``(key,value)`` line per entity, can be
written and imported too; the importer splits at the *last* comma, so keys
holding commas or parentheses survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A text lookup line: an opening parenthesis, the key (anything, greedy up
#: to the last comma), a comma, the value, a closing parenthesis.
TEXT_LOOKUP_LINE = r"^\((.*),([^,]*)\)$"


def save_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def plain_decimal(value: Column) -> Column:
    """A double in plain decimal notation; with an exponent only where plain digits would change it."""
    text = F.when(F.abs(value) < 1, value.cast("decimal(38,37)").cast("string")).otherwise(value.try_cast("decimal(38,18)").cast("string"))
    text = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(text.try_cast("double") == value, text).otherwise(value.cast("string"))


def write_text_lookup(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key,value)`` lines, values in plain decimal form."""
    line = F.concat(F.lit("("), F.col(key), F.lit(","), plain_decimal(F.col(value).cast("double")), F.lit(")"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_text_vocabulary(vocabulary: DataFrame, path: str, files: int = 3) -> None:
    """Write the tags in order of rank, one per line, over several files."""
    lines = vocabulary.repartitionByRange(files, "rank").sortWithinPartitions("rank")
    lines.select(F.col("tag").alias("value")).write.mode("overwrite").text(path)


def import_text_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """(rank, tag) of every line of a folder of text files, as it stands.

    Ranks count the lines from 1, through the files in order of their names.  A file
    is read whole: a vocabulary is small, and its lines must stay in order.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file"), "value")
    lines = F.split("value", "\r\n|\r|\n", -1)
    ended = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)  # the last line has an end
    files = files.select("file", ended.alias("lines"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select(F.coalesce(F.sum(F.size("lines")).over(earlier), F.lit(0)).alias("before"), "lines")
    return placed.select("before", F.posexplode("lines").alias("line", "tag")).select((F.col("before") + F.col("line") + 1).cast("int").alias("rank"), "tag")


def import_text_lookup(spark: SparkSession, path: str, key: str = "entity_id", value: str = "value") -> DataFrame:
    """Parse ``(key,value)`` lines; a line that does not fit the form fails the job."""
    lines = spark.read.text(path)
    matched = F.col("value").rlike(TEXT_LOOKUP_LINE)
    raw_value = F.regexp_extract("value", TEXT_LOOKUP_LINE, 2)
    parsed = raw_value.try_cast("double")
    checked = F.when(
        ~matched | parsed.isNull(),
        F.raise_error(F.concat(F.lit("malformed lookup line: "), F.col("value"))),
    ).otherwise(parsed)
    return lines.select(
        F.regexp_extract("value", TEXT_LOOKUP_LINE, 1).alias(key),
        checked.cast("double").alias(value),
    )
