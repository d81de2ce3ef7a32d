"""Data-quality measures: missing cells, rule breaches, duplicates, completeness,
outliers, gaps and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.ranks import exact_quantiles
from carepulse.session import checkpoint_root


def missing_share(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, cells, NULL cells and their share for one table (one pass)."""
    cols = df.columns
    missing = sum((F.count(F.when(F.col(c).isNull(), 1)) for c in cols), F.lit(0))
    g = df.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing"))
    return g.select(
        F.lit(table_name).alias("table_name"), "rows", (F.col("rows") * len(cols)).alias("cells"),
        F.col("missing").cast("long").alias("missing"),
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("missing") / (F.col("rows") * len(cols))).alias("share"),
    )


def rule_flags(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add one boolean column per rule: true when the row breaks it (NULL passes)."""
    return df.select("*", *[F.coalesce(~cond, F.lit(False)).alias(f"_brk_{name}") for name, cond in rules])


def rule_counts(flagged: DataFrame, table_name: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    g = flagged.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.when(F.col(f"_brk_{n}"), 1)).alias(n) for n, _ in rules])
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(n).alias("rule"), F.col(n).alias("violations"),
                 F.col("rows").alias("rows"))
        for n, _ in rules
    ])).alias("r")).select("r.*")


def any_breach(rules: Sequence[tuple[str, Column]]) -> Column:
    out = F.lit(False)
    for n, _ in rules:
        out = out | F.col(f"_brk_{n}")
    return out


def duplicate_constant_share(df: DataFrame, table_name: str) -> DataFrame:
    """Share of duplicated rows, and of columns with at most one distinct non-null value.

    Constancy is tested as min == max over non-null values, which needs no
    distinct count per column.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.lit(1).alias("_x")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    def const(c: str) -> Column:
        if dict(df.dtypes)[c].startswith(("map", "array", "struct", "variant", "binary")):
            return (F.count_distinct(F.col(c)) <= 1).cast("int")
        return F.when(F.min(c).isNull() | (F.min(c) == F.max(c)), 1).otherwise(0)
    basic = df.agg(F.count(F.lit(1)).alias("rows"), sum((const(c) for c in cols), F.lit(0)).alias("_const"))
    # two one-row aggregates; a union plus one small aggregate combines them without a join
    both = basic.select("rows", "_const", F.lit(None).cast("long").alias("distinct_rows")).unionByName(
        distinct_rows.select(F.lit(None).cast("long").alias("rows"), F.lit(None).cast("int").alias("_const"),
                             "distinct_rows"))
    g = both.agg(F.max("rows").alias("rows"), F.max("_const").alias("_const"), F.max("distinct_rows").alias("distinct_rows"))
    return g.select(
        F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise((F.col("rows") - F.col("distinct_rows")) / F.col("rows")).alias("duplicate_share"),
        (F.col("_const") / F.lit(float(len(cols)))).alias("constant_share"),
    )


def completeness(rows: DataFrame, table_name: str, ts: str, measures: Sequence[str], as_of: str,
                 windows: Sequence[int] = (7, 30, 90, 180)) -> DataFrame:
    asof = F.to_timestamp(F.lit(as_of))
    nonnull = sum((F.col(m).isNotNull().cast("int") for m in measures), F.lit(0))
    earliest = asof - F.make_interval(days=F.lit(max(windows)))
    base = rows.filter((F.col(ts) >= earliest) & (F.col(ts) <= asof)).select("patient_id", F.col(ts).alias("_t"), nonnull.alias("_nn"))
    parts = []
    for d in windows:
        inw = F.col("_t") >= asof - F.make_interval(days=F.lit(d))
        parts += [F.count(F.when(inw, 1)).alias(f"r{d}"), F.sum(F.when(inw, F.col("_nn"))).alias(f"n{d}")]
    g = base.groupBy("patient_id").agg(*parts)
    longf = g.select("patient_id", F.explode(F.array(*[
        F.struct(F.lit(d).alias("window_days"), F.col(f"r{d}").alias("rows"), F.col(f"n{d}").alias("nn"))
        for d in windows
    ])).alias("w")).select("patient_id", "w.*").filter(F.col("rows") > 0)
    comp = F.col("nn") / (F.col("rows") * F.lit(float(len(measures))))
    return longf.select(
        "patient_id", F.lit(table_name).alias("table_name"), F.col("window_days").cast("int"), "rows",
        comp.alias("completeness"),
        F.when(comp >= 0.95, "pass").when(comp >= 0.8, "warning").otherwise("fail").alias("status"))


def iqr_outliers(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Rows outside [q1 - 1.5 IQR, q3 + 1.5 IQR] of their key's values (exact quartiles).

    Each key's fences are one row, so the fence table is as small as the
    number of keys; AQE measures it and broadcasts it, and the (heavily
    skewed) rows are joined map-side without a shuffle by key.
    """
    q = exact_quantiles(rows, [key], value, [0.25, 0.75])
    fences = q.groupBy(key).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
        F.first("n").alias("_n"))
    iqr = F.col("q3") - F.col("q1")
    fences = fences.select(key, "_n", (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper"))
    joined = rows.join(fences.drop("_n"), [key], "inner")
    return joined.filter((F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper")))


def fill_daily(rows: DataFrame, ts: str, value: str) -> DataFrame:
    """Daily series per patient on a full calendar with forward fill.

    Rows are first reduced to one per (patient, day), so the per-patient
    window holds at most one row per calendar day whatever the raw volume.
    """
    daily = rows.groupBy("patient_id", F.to_date(ts).alias("day")).agg(F.avg(value).alias("observed"))
    span = daily.groupBy("patient_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    cal = span.select("patient_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    full = cal.join(daily, ["patient_id", "day"], "left")
    w = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last("observed", ignorenulls=True).over(w)
    return full.select("patient_id", "day", filled.alias("steps"),
                       (F.col("observed").isNull() & filled.isNotNull()).alias("filled"))


def interpolate_daily(rows: DataFrame, ts: str, values: Sequence[str]) -> DataFrame:
    """Daily series per patient from the first to the last day with a row, each value on a straight line between its known neighbours.

    A day's known value is the mean of its values; null and NaN don't count.  Days before a value's first known day or after its last
    have none.  ``interpolated`` counts the day's values that come from a line.  Rows are first reduced to one per (patient, day), so
    a window holds at most one row per calendar day whatever the raw volume.
    """
    known = {c: F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(c) for c in values}
    daily = rows.groupBy("patient_id", F.to_date(ts).alias("day")).agg(*known.values())
    following = F.lead("day").over(Window.partitionBy("patient_id").orderBy("day"))
    until = F.greatest("day", F.date_sub(F.coalesce(following, "day"), 1))
    dates = daily.withColumn("_until", until).withColumn("_date", F.explode(F.sequence("day", "_until")))
    full = dates.select("patient_id", F.col("_date").alias("day"), *(F.when(F.col("_date") == F.col("day"), F.col(c)).alias(c) for c in values))
    point = {c: F.when(F.col(c).isNotNull(), F.struct("day", F.col(c).alias("v"))) for c in values}
    # both directions look back in their own order: a frame that looks ahead is worked out anew for every row
    for name, order in (("_a", F.col("day").asc()), ("_b", F.col("day").desc())):
        seen = Window.partitionBy("patient_id").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        full = full.withColumns({f"{name}_{c}": F.last(point[c], ignorenulls=True).over(seen) for c in values})

    def line(c: str) -> Column:
        a, b = F.col(f"_a_{c}"), F.col(f"_b_{c}")
        return F.coalesce(F.col(c), a["v"] + (b["v"] - a["v"]) * F.datediff("day", a["day"]) / F.datediff(b["day"], a["day"]))

    made = sum((F.when(F.col(c).isNull() & line(c).isNotNull(), 1).otherwise(0) for c in values), F.lit(0))
    return full.select("patient_id", "day", *(line(c).alias(c) for c in values), made.cast("int").alias("interpolated"))


def day_gaps(rows: DataFrame, ts: str) -> DataFrame:
    days = rows.select("patient_id", F.to_date(ts).alias("day")).distinct()
    w = Window.partitionBy("patient_id").orderBy("day")
    d = days.withColumn("_gap", F.datediff("day", F.lag("day").over(w)))
    return d.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("_gap") > 1, 1)).alias("gaps"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"))


def out_of_order(rows: DataFrame, event_ts: str, arrival_ts: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Per patient, rows whose event time is earlier than the latest event time
    among rows that arrived before them.

    A running maximum over a patient's whole arrival history would put a hot
    patient in one task.  Rows are instead range-partitioned on
    (patient, arrival, id); each partition keeps its own running maximum and
    adds the maximum carried from earlier partitions of the same patient,
    taken from a table with one row per (patient, partition) slice.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(rows.sparkSession)
    order = [F.col("patient_id"), F.col(arrival_ts), F.col(id_col)]
    parted = rows.select("patient_id", event_ts, arrival_ts, id_col).repartitionByRange(n, *order) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy("_pid", "patient_id").orderBy(arrival_ts, id_col).rowsBetween(
        Window.unboundedPreceding, -1)
    local = parted.withColumn("_prev_max", F.max(event_ts).over(w))
    slices = parted.groupBy("patient_id", "_pid").agg(F.max(event_ts).alias("_smax"))
    sw = Window.partitionBy("patient_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select("patient_id", "_pid", F.max("_smax").over(sw).alias("_carry"))
    joined = local.join(carry, ["patient_id", "_pid"], "inner")
    before = F.greatest(F.col("_prev_max"), F.col("_carry"))
    return joined.groupBy("patient_id").agg(
        F.count(F.when(F.col(event_ts) < before, 1)).alias("out_of_order"))
