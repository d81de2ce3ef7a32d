"""Exact ranks and quantiles without putting a whole column in one task.

A window ordered over a full column (``Window.partitionBy(feature).orderBy(v)``)
sends every value of that feature to one task.  Instead:

1. count rows per (group, distinct value)  -- partial aggregation, skew-proof;
2. range-partition those counts on (group, value): Spark samples the bounds,
   so every partition holds a similar number of distinct values however
   large one group is, and a group spans consecutive partitions;
3. total each (group, partition) slice and turn slice totals into offsets
   with a window over that small table;
4. run the ordered running sum inside each slice only, then add the offset.

The partitioned counts are checkpointed so the partition ids used by steps 3
and 4 are fixed.  Every exact statistic that needs ranks (medians, quartiles,
AUROC, average precision, KS, Mann-Whitney, Wasserstein) is an aggregate over
the result of step 4.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_sums(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    partitions: int | None = None,
    descending: bool = False,
    keep_bucket: bool = False,
) -> DataFrame:
    """Running sums of ``sum_cols`` over distinct ``value_col`` within each group.

    ``counts`` must hold one row per (group, value).  Adds ``cum_<c>`` (sum up
    to and including this value, in the chosen order) and ``tot_<c>`` (group
    total) for every ``c`` in ``sum_cols``.  NULL values are not ranked.
    ``_bucket`` (the slice id, increasing along the order) is kept on request.
    """
    g = list(group_cols)
    checkpoint_root(counts.sparkSession)
    vorder = F.col(value_col).desc() if descending else F.col(value_col).asc()
    parted = (
        counts.filter(F.col(value_col).isNotNull())
        .repartitionByRange(_partitions(counts, partitions), *[F.col(c) for c in g], vorder)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = parted.groupBy(*g, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    gw = Window.partitionBy(*g).orderBy("_bucket")
    gall = Window.partitionBy(*g)
    offsets = totals.select(
        *g, "_bucket",
        *[(F.sum(f"_bt_{c}").over(gw) - F.col(f"_bt_{c}")).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_bt_{c}").over(gall).alias(f"tot_{c}") for c in sum_cols],
    )
    w = Window.partitionBy("_bucket", *g).orderBy(vorder).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = parted.select("*", *[F.sum(c).over(w).alias(f"_run_{c}") for c in sum_cols])
    out = running.join(offsets, [*g, "_bucket"], "inner")
    return out.select(
        *[c for c in counts.columns],
        *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[F.col(f"tot_{c}") for c in sum_cols],
        *([F.col("_bucket")] if keep_bucket else []),
    )


def with_next_value(ranked: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add ``next_value``: the next larger distinct value in the group (NULL for the last).

    Works on the output of ``prefix_sums(..., keep_bucket=True)``: the lead is
    taken inside each range bucket, and the last value of a bucket borrows the
    smallest value of the next non-empty bucket from a (group, bucket) table.
    """
    g = list(group_cols)
    firsts = ranked.groupBy(*g, "_bucket").agg(F.min(value_col).alias("_first"))
    firsts = firsts.withColumn(
        "_next_first", F.lead("_first").over(Window.partitionBy(*g).orderBy("_bucket"))
    ).drop("_first")
    w = Window.partitionBy(*g, "_bucket").orderBy(value_col)
    out = ranked.withColumn("_lead", F.lead(value_col).over(w)).join(firsts, [*g, "_bucket"], "inner")
    return out.withColumn("next_value", F.coalesce("_lead", "_next_first")).drop("_lead", "_next_first")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks.

    Same definition as ``numpy.quantile`` / DuckDB ``quantile_cont``: position
    h = (n-1)*p, value = v[floor h] + (h - floor h) * (v[ceil h] - v[floor h]).
    Returns one row per (group, p) with columns ``q`` and ``value``, plus ``n``.
    Groups with no non-null values produce no rows.
    """
    g = list(group_cols)
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_n"))
    )
    ranked = prefix_sums(counts, g, value_col, ["_n"], partitions)
    # 0-based rank range [lo, hi) of each distinct value
    ranked = ranked.withColumn("_lo", F.col("cum__n") - F.col("_n")).withColumn(
        "_hi", F.col("cum__n")
    )
    targets = F.array(*[
        F.struct(
            F.lit(float(p)).alias("q"),
            F.floor((F.col("tot__n") - 1) * F.lit(float(p))).alias("k0"),
            F.ceil((F.col("tot__n") - 1) * F.lit(float(p))).alias("k1"),
            ((F.col("tot__n") - 1) * F.lit(float(p))
             - F.floor((F.col("tot__n") - 1) * F.lit(float(p)))).alias("frac"),
        )
        for p in probs
    ])
    hits = ranked.select(
        *g, value_col, "_lo", "_hi", F.col("tot__n").alias("n"), F.explode(targets).alias("t")
    ).filter(
        ((F.col("t.k0") >= F.col("_lo")) & (F.col("t.k0") < F.col("_hi")))
        | ((F.col("t.k1") >= F.col("_lo")) & (F.col("t.k1") < F.col("_hi")))
    )
    hits = hits.select(
        *g, "n", F.col("t.q").alias("q"), F.col("t.frac").alias("frac"),
        F.when((F.col("t.k0") >= F.col("_lo")) & (F.col("t.k0") < F.col("_hi")), F.col(value_col)).alias("v0"),
        F.when((F.col("t.k1") >= F.col("_lo")) & (F.col("t.k1") < F.col("_hi")), F.col(value_col)).alias("v1"),
    )
    agg = hits.groupBy(*g, "q").agg(
        F.max("v0").alias("v0"), F.max("v1").alias("v1"), F.first("frac").alias("frac"),
        F.first("n").alias("n"),
    )
    return agg.select(
        *g, "q", (F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))).alias("value"), "n"
    )


def exact_medians_wide(df: DataFrame, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row holding the exact median of each column in ``cols`` (NULL if empty).

    The columns are unpivoted to (column, value) so all medians come from one
    distributed ranking pass.
    """
    longf = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
            for c in cols
        ])).alias("kv")
    ).select("kv.*")
    med = exact_quantiles(longf, ["column"], "value", [0.5], partitions)
    return med.groupBy().pivot("column", list(cols)).agg(F.first("value"))
