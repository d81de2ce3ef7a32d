"""Replay of the streams over past data, with stops, against what a batch job makes of the same rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import move_folder, run_dir
from carepulse.sources.tables import SCHEMAS, Tables
from carepulse.streaming import pipelines as P

STOPS = ("2023-06-01", "2024-03-01")


class Replayed(NamedTuple):
    """A stream, the table that feeds it, the column that tells when a row arrived, and the batch job with the same results.

    The batch job works out the results of all months in one pass.  If the stream ``appends``, its result only gains files, and a row of either
    side counts from its ``month`` on; otherwise the result is replaced, and a row counts in its ``month`` alone.
    """

    run: Callable[..., DataFrame]
    table: str
    arrival: str
    batch: Callable[[DataFrame, list[dt.date]], DataFrame]
    appends: bool


STREAMS = {
    "stream_prediction_log": Replayed(P.stream_prediction_log, "prediction_log", "logged_at", lambda rows, months: P.scored_requests(rows), True),
    "stream_monitoring": Replayed(P.stream_monitoring, "prediction_log", "logged_at", P.monitored_windows, False),
    "stream_feature_push": Replayed(P.stream_feature_push, "wearable_readings", "created_timestamp", P.readings_by_month, False),
}


class PlannedStop(Exception):
    """Raised between the writing of a batch's results and the note that it is done."""


def _stop(batch_id: int) -> None:
    raise PlannedStop(f"planned stop in batch {batch_id}")


def monthly_differences(result: DataFrame, expected: DataFrame, months: list, appends: bool = False) -> list[tuple[int, int]]:
    """For each of ``months``, how many rows ``result`` has, and how many rows are in only one of the two, counting repeated rows.

    Rows count in their ``month``, with ``appends`` in all later ones too.  Only rows without a match are then repeated for these months.
    """
    def spread(rows: DataFrame) -> DataFrame:
        later = F.filter(F.array(*map(F.lit, months)), lambda m: m >= F.col("month"))
        return rows.withColumn("month", F.explode(later)) if appends else rows

    sides = result.withColumn("_side", F.lit(1)).unionByName(expected.withColumn("_side", F.lit(-1)))
    single = spread(sides.groupBy(*expected.columns).agg(F.sum("_side").alias("_more")).filter("_more != 0"))
    single = single.groupBy(*expected.columns).agg(F.sum("_more").alias("_more")) if appends else single
    n = dict(spread(result.groupBy("month").count()).groupBy("month").agg(F.sum("count")).collect())
    differing = dict(single.groupBy("month").agg(F.sum(F.abs("_more"))).collect())
    return [(n.get(m, 0), differing.get(m, 0)) for m in months]


def differences(result: DataFrame, expected: DataFrame) -> tuple[int, int]:
    """How many rows ``result`` has, and how many rows are in only one of the two, counting repeated rows."""
    return monthly_differences(*(side.withColumn("month", F.lit(0)) for side in (result, expected)), [0])[0]


def with_months(results: dict[dt.date, DataFrame], appends: bool) -> DataFrame:
    """The results that a stream had in each month, as one table with the ``month``; of one that ``appends``, each row once, with its first month."""
    if not appends:
        return reduce(DataFrame.unionByName, [result.withColumn("month", F.lit(month)) for month, result in results.items()])
    first, last = {}, results[max(results)]
    for month, result in results.items():
        for file in result.inputFiles():
            first.setdefault(file, month)
    files = last.sparkSession.createDataFrame(list(first.items()), "_file string, month date")
    return last.withColumn("_file", F.input_file_name()).join(F.broadcast(files), "_file").drop("_file")


def replay(spark: SparkSession, name: str, rows: DataFrame, stops: tuple[str, ...] = STOPS, out_dir: str | None = None) -> list[tuple]:
    """Feed a stream one month of arrivals after the other and compare its result of each month with the batch result.

    In the months of ``stops`` the stream is stopped after it has written its result, and started again.  A result is a table over files that
    later months leave as they are, so all are compared at the end, and the work does not grow with the square of the months.
    """
    stream, home = STREAMS[name], run_dir(spark, f"replays/{name}", out_dir)
    months = rows.withColumn("month", F.trunc(stream.arrival, "month"))
    months.write.partitionBy("month").parquet(f"{home}/waiting")
    counts = spark.read.parquet(f"{home}/waiting").groupBy("month").count().orderBy("month").collect()
    source = dict(data_dir=f"{home}/arrived/*", out_dir=f"{home}/out", files="*.parquet")
    results = {}
    for month, _ in counts:
        move_folder(spark, f"{home}/waiting/month={month}", f"{home}/arrived/{month}")
        if str(month) in stops:
            try:
                stream.run(spark, **source, after_batch=_stop)
            except StreamingQueryException as error:
                if PlannedStop.__name__ not in str(error):
                    raise
        results[month] = stream.run(spark, **source)
    if not results:
        return []
    arrived = spark.read.schema(SCHEMAS[stream.table]).parquet(f"{home}/arrived/*").withColumn("month", F.trunc(stream.arrival, "month"))
    found = monthly_differences(with_months(results, stream.appends), stream.batch(arrived, list(results)), list(results), stream.appends)
    return [(name, month, n, *both) for (month, n), both in zip(counts, found)]


def stream_equals_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All streams replayed over their tables: per month of arrival the rows that came, the rows of the result, and how many of them a batch job has not."""
    tables = Tables(spark, root)
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        jobs = [pool.submit(replay, spark, name, getattr(tables, s.table), STOPS, out_dir) for name, s in STREAMS.items()]
        rows = [row for job in jobs for row in job.result()]
    return spark.createDataFrame(rows, "stream string, batch date, input_rows bigint, result_rows bigint, differing_rows bigint")
