"""Reference and current monitoring extracts as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import folder_names

# Quotes are doubled and backslashes are plain characters; nothing is trimmed; a null is an empty field, an empty text is quoted.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

EMPTY = "\0"  # stands for a quoted empty text while reading, which Spark would otherwise take for a null


def write_extract(rows: DataFrame, path: str) -> None:
    rows.write.options(**CSV_FORMAT).csv(path)


def read_extract(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows as they were written, line breaks in texts included."""
    rows = spark.read.schema(schema).options(**CSV_FORMAT | {"emptyValue": EMPTY}).option("multiLine", True).csv(path)
    return rows.select(*[F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) if t == "string" else c for c, t in rows.dtypes])


def monitoring_extracts(spark: SparkSession, folder: str, schema: str, current: str = "current.csv") -> DataFrame:
    """The reference extract and a current one, told apart by ``side``.

    Without the expected current extract, the last other one by name (``current*``) is taken.  A missing reference extract, or
    none that is current, is an error.
    """
    names = folder_names(spark, folder)
    others = sorted(n for n in names if n.startswith("current"))
    if "reference.csv" not in names or not others:
        raise FileNotFoundError(f"no {'current' if 'reference.csv' in names else 'reference'} extract in {folder}")
    current = current if current in names else others[-1]
    return read_extract(spark, f"{folder}/reference.csv", schema).withColumn("side", F.lit("reference")).unionByName(
        read_extract(spark, f"{folder}/{current}", schema).withColumn("side", F.lit("current")))
