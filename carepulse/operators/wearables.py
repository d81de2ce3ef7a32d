"""The wearables feature view: means of each signal over the last days, per patient and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.feature_store import VIEWS

SIGNALS = VIEWS["wearables"].fields
DAYS = 7


def daily_view(readings: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per patient and day with a reading: the means of all readings of this day and the ``days - 1`` before it.

    ``event_timestamp`` is the midnight that ends the day.  Null and NaN don't count.  Readings are summed up per day first, so a window holds
    at most one row per day, however many readings a patient has.
    """
    known = {s: F.when(~F.isnan(F.col(s).cast("double")), F.col(s).cast("double")) for s in SIGNALS}
    daily = readings.dropDuplicates(["reading_id"]).groupBy("patient_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count("*").alias("readings"), F.max("created_timestamp").alias("created_timestamp"),
        *(F.sum(v).alias(f"sum_{s}") for s, v in known.items()), *(F.count(v).alias(f"n_{s}") for s, v in known.items()))
    span = Window.partitionBy("patient_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return daily.select(
        "patient_id", F.date_add("day", 1).cast("timestamp").alias("event_timestamp"), F.sum("readings").over(span).alias("readings"),
        *(F.try_divide(F.sum(f"sum_{s}").over(span), F.sum(f"n_{s}").over(span)).alias(s) for s in SIGNALS),
        F.max("created_timestamp").over(span).alias("created_timestamp"))


def refreshed_view(view: DataFrame, readings: DataFrame, late: DataFrame, days: int = DAYS) -> DataFrame:
    """``view`` with the days that ``late`` readings touch worked out anew from all ``readings``; other rows are taken over."""
    day = F.to_date("event_timestamp")
    touched = late.select("patient_id", F.explode(F.sequence(day, F.date_add(day, days - 1))).alias("day")).distinct()
    needed = touched.select("patient_id", F.explode(F.sequence(F.date_sub("day", days - 1), "day")).alias("day")).distinct()
    part = daily_view(readings.withColumn("day", day).join(needed, ["patient_id", "day"], "left_semi").drop("day"), days)
    ends = touched.select("patient_id", F.date_add("day", 1).cast("timestamp").alias("event_timestamp"))
    keys = ["patient_id", "event_timestamp"]
    return view.join(ends, keys, "left_anti").unionByName(part.join(ends, keys, "left_semi"))
