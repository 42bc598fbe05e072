"""Readers for the listing tables, with declared column types.

Every job reads its inputs through these functions, so a column whose
physical type drifts (say ``price`` arriving as a string) fails the job at
the scan instead of silently producing nulls further down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STR = T.StringType()
_DBL = T.DoubleType()
_TAGS = T.ArrayType(T.StringType())

#: Columns shared by labelled and fresh listings, in table order.
LISTING_FIELDS = [
    ("row_id", _STR),
    ("listing_id", T.LongType()),
    ("manager_id", _STR),
    ("building_id", _STR),
    ("bedrooms", _DBL),
    ("bathrooms", _DBL),
    ("price", _DBL),
    ("features", _TAGS),
    ("photos", _TAGS),
    ("description", _STR),
    ("display_address", _STR),
    ("street_address", _STR),
    ("latitude", _DBL),
    ("longitude", _DBL),
    ("created", _STR),
    ("received_at", T.TimestampType()),
]

RENTALS_SCHEMA = T.StructType(
    [T.StructField("row_id", _STR), T.StructField("interest_level", _STR)]
    + [T.StructField(n, t) for n, t in LISTING_FIELDS if n != "row_id"]
)

FRESH_RENTALS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LISTING_FIELDS])

RENTAL_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", _STR),
        T.StructField("drop_id", T.LongType()),
        T.StructField("split", _STR),
        T.StructField("attribute", _STR),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", _STR),
    ]
)

SCHEMAS = {
    "rentals": RENTALS_SCHEMA,
    "fresh_rentals": FRESH_RENTALS_SCHEMA,
    "rental_files": RENTAL_FILES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table's columns do not have the declared types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select the declared columns in declared order, failing on a type mismatch."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"{field.name}: missing")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{field.name}: {actual[field.name].simpleString()} "
                f"instead of {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the listing tables from a data folder with its declared types."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, SCHEMAS[name], name)


def read_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rentals")


def read_fresh_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fresh_rentals")


def read_rental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rental_files")
