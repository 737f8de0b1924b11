"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` merges every distinct value in a single task.
``grouped_quantiles`` instead counts equal values, sorts the distinct ones into
ranges of even size and finds each rank from the sizes of the ranges before it,
so neither a large group nor a frequent value ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.sources.sinks import write_and_read
from voltide.workspace import shared_root


def _clean_values(df: DataFrame, col: str) -> DataFrame:
    y = F.col(col).cast("double")
    return df.select(y.alias("y")).where(F.col("y").isNotNull() & ~F.isnan("y"))


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation computed from the nearer end, as NumPy's default method does."""
    return F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)


def grouped_quantiles(df: DataFrame, col: str, qs: Sequence[float], by: str | None = None) -> DataFrame:
    """``group``, ``n`` and ``values`` per value of ``by`` (null is a group too): quantiles at position ``q (n - 1)`` of the
    ascending non-null values, linearly interpolated.  Groups without a value are absent.
    """
    spark = df.sparkSession
    rows = df.select((F.col(by) if by else F.lit(None).cast("string")).alias("group"), F.col(col).cast("double").alias("y"))
    counts = rows.where(F.col("y").isNotNull() & ~F.isnan("y")).groupBy("group", "y").agg(F.count("*").alias("n"))
    ranges = counts.repartitionByRange("group", "y").withColumn("part", F.spark_partition_id())
    # Written, so that every use sees the same ranges.
    ranges = write_and_read(spark, ranges, f"{shared_root(spark)}/voltide/value_ranges", order_by=None)
    sizes = ranges.groupBy("group", "part").agg(F.sum("n").alias("size"))
    group = Window.partitionBy("group")
    sizes = sizes.select(
        F.col("group").alias("g"), F.col("part").alias("p"), F.sum("size").over(group).alias("total"), (F.sum("size").over(group.orderBy("part")) - F.col("size")).alias("before")
    )
    ranked = ranges.join(sizes, F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("group", "part").orderBy("y"))
    ranked = ranked.select("group", "total", "y", (end - F.col("n")).alias("start"), end.alias("end"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("start")) & (rank < F.col("end")), F.col("y")))

    at = [F.lit(float(q)) * (F.col("total") - 1) for q in qs]
    found = ranked.groupBy("group", "total").agg(
        *[value_at(F.floor(p)).alias(f"a{i}") for i, p in enumerate(at)],
        *[value_at(F.least(F.floor(p) + 1, F.col("total") - 1)).alias(f"b{i}") for i, p in enumerate(at)],
    )
    values = [_lerp(F.col(f"a{i}"), F.col(f"b{i}"), p - F.floor(p)) for i, p in enumerate(at)]
    return found.select("group", F.col("total").alias("n"), F.array(*values).alias("values"))


def quantiles_up_to(df: DataFrame, col: str, qs: Sequence[float], period: Column, cutoffs: Sequence[int]) -> DataFrame:
    """``cutoff``, ``n`` and ``values`` as in ``grouped_quantiles``, over all values whose ``period`` is at most the cutoff.

    Values are counted and sorted into ranges once.  Sums over ranges and periods tell in which range each rank of
    each cutoff lies, and only those ranges are looked at again.  A cutoff without values is absent.
    """
    spark = df.sparkSession
    rows = df.select(period.cast("int").alias("period"), F.col(col).cast("double").alias("y")).where(F.col("y").isNotNull() & ~F.isnan("y"))
    ranges = rows.groupBy("period", "y").agg(F.count("*").alias("n")).repartitionByRange("y").withColumn("part", F.spark_partition_id())
    ranges = write_and_read(spark, ranges, f"{shared_root(spark)}/voltide/value_ranges", order_by=None)
    seen_by = F.explode(F.filter(F.array(*[F.lit(int(c)) for c in cutoffs]), lambda c: c >= F.col("period"))).alias("cutoff")
    sizes = ranges.groupBy("period", "part").agg(F.sum("n").alias("n")).select("part", "n", seen_by).groupBy("cutoff", "part").agg(F.sum("n").alias("size"))
    cutoff = Window.partitionBy("cutoff")
    sizes = sizes.select("cutoff", "part", "size", F.sum("size").over(cutoff).alias("total"), (F.sum("size").over(cutoff.orderBy("part")) - F.col("size")).alias("before"))
    at = [F.lit(float(q)) * (F.col("total") - 1) for q in qs]
    ranks = F.explode(F.array(*[F.floor(p) for p in at], *[F.least(F.floor(p) + 1, F.col("total") - 1) for p in at])).alias("rank")
    wanted = sizes.select("*", ranks).where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("size"))).distinct()
    near = ranges.join(wanted, "part").where(F.col("period") <= F.col("cutoff")).groupBy("cutoff", "total", "rank", "before", "y").agg(F.sum("n").alias("n"))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("cutoff", "rank").orderBy("y"))
    found = near.withColumn("end", end).where((F.col("rank") >= F.col("end") - F.col("n")) & (F.col("rank") < F.col("end")))
    by_rank = found.groupBy("cutoff", "total").agg(F.map_from_entries(F.collect_list(F.struct("rank", "y"))).alias("at"))
    values = [_lerp(F.col("at")[F.floor(p)], F.col("at")[F.least(F.floor(p) + 1, F.col("total") - 1)], p - F.floor(p)) for p in at]
    return by_rank.select("cutoff", F.col("total").alias("n"), F.array(*values).alias("values"))


# Items that a value summary keeps; the error in rank is then about a thousandth.
SUMMARY_SIZE = 4_000


def summarize_values(df: DataFrame, col: str, period: Column) -> DataFrame:
    """One row per ``period`` with the number of values, the extremes and a sketch that can be merged with others."""
    rows = df.select(period.alias("period"), F.col(col).cast("double").alias("y")).where(F.col("y").isNotNull() & ~F.isnan("y"))
    return rows.groupBy("period").agg(
        F.count("*").alias("n"), F.min("y").alias("lowest"), F.max("y").alias("highest"), F.kll_sketch_agg_double("y", SUMMARY_SIZE).alias("sketch"))


def quantiles_of_summaries(summaries: DataFrame, qs: Sequence[float], by: Sequence[str]) -> DataFrame:
    """``n`` and ``values`` per group of summaries: exact extremes, and values of the data within the sketch's error in between."""
    merged = summaries.groupBy(*by).agg(F.sum("n").alias("n"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), F.kll_merge_agg_double("sketch", SUMMARY_SIZE).alias("sketch"))
    values = [F.col("lowest") if q <= 0 else F.col("highest") if q >= 1 else F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))) for q in qs]
    return merged.select(*by, "n", F.array(*values).alias("values"))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> tuple[int, list[float]]:
    """``(n, values)``: the quantiles of all non-null values."""
    row = grouped_quantiles(df, col, qs).first()
    return (row["n"], row["values"]) if row else (0, [])


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> tuple[int, list[float]]:
    """``(n, values)``: actual values within ``1/accuracy`` rank error; ``q = 0`` and ``1`` are the exact extremes."""
    y = _clean_values(df, col)
    inner = [q for q in qs if 0 < q < 1]
    row = y.agg(
        F.count("*").alias("n"),
        F.min("y").alias("lo"),
        F.max("y").alias("hi"),
        F.percentile_approx("y", inner or [0.5], accuracy).alias("mid"),
    ).first()
    if not row["n"]:
        return 0, []
    mid = iter(row["mid"] or [])
    out = []
    for q in qs:
        out.append(row["lo"] if q <= 0 else row["hi"] if q >= 1 else next(mid))
    return row["n"], out
