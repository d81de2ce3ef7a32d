"""Build small raw tables for tests from dicts; unspecified columns are NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import _parse_datatype_string

from carepulse.sources.tables import SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = _parse_datatype_string(SCHEMAS[name])
    names = [f.name for f in schema.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``{root}/{name}.parquet`` so query functions can read it."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def rows_by(df: DataFrame, *keys: str) -> dict:
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}
