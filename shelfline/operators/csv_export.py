"""CSV export of flat product rows and reading it back without loss.

Options that make the round trip exact: a header row; every field is
quoted-escaped by doubling; NULL is written as an unquoted empty field
and '' as a quoted empty field, so they stay distinct; edge white space
is preserved on both sides; records may span lines (values with line
breaks), so the reader runs in multi-line mode with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_products_csv(df: DataFrame, path: str) -> None:
    (df.write.mode("errorifexists").options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_products_csv(spark, path: str, schema) -> DataFrame:
    # no null marker on read: only an unquoted empty field is NULL, a quoted one is ''
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", None).option("mode", "FAILFAST").csv(path))


def roundtrip(df: DataFrame, path: str) -> DataFrame:
    write_products_csv(df, path)
    return read_products_csv(df.sparkSession, path, df.schema)
