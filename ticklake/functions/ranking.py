"""Exact per-key ranks and positions without sorting a whole key in one task.

Values are first counted: ``(key, value, count)``, with partial sums before the
shuffle, so that copies of one value are one row from then on. The distinct
values are cut into buckets by approximate per-key quantiles; counts are summed
inside a bucket, and a table of ``keys x buckets`` rows adds what lies in the
buckets before. Ranks go back to the rows by a join in which frequent values
and nulls stay spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64
#: A value that makes up this share of its key's rows is frequent: a key has at most 1 / share of them.
FREQUENT = 0.01
#: Numbers that rows without a join partner are spread over.
SPREAD = 1021


def value_counts(df: DataFrame, key: str, col: str, buckets: int = BUCKETS) -> DataFrame:
    """``key``, ``col``, ``_k`` (its rows), ``_before`` (rows of the key with a smaller value) and ``_n``
    (the key's rows), for each distinct non-null value of each key."""
    counts = df.where(F.col(key).isNotNull() & F.col(col).isNotNull()).groupBy(key, col).agg(F.count("*").alias("_k"))
    probs = [i / buckets for i in range(1, buckets)]
    splits = counts.groupBy(key).agg(F.percentile_approx(col, probs, 1000).alias("_splits"))
    placed = counts.join(splits, key).withColumn(
        "_bucket", F.size(F.filter("_splits", lambda s: s < F.col(col)))).drop("_splits")
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(key, "_bucket").agg(F.sum("_k").alias("_cnt")).select(
        key, "_bucket",
        F.coalesce(F.sum("_cnt").over(earlier(key, "_bucket")), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(key)).alias("_n"))
    inside = placed.withColumn("_in", F.coalesce(F.sum("_k").over(earlier(key, "_bucket", col)), F.lit(0)))
    return inside.join(offsets, [key, "_bucket"]).select(key, col, "_k", (F.col("_off") + F.col("_in")).alias("_before"), "_n")


def exact_rank(df: DataFrame, key: str, col: str, buckets: int = BUCKETS) -> DataFrame:
    """Adds ``_rank`` (1 + count of strictly smaller non-null values of the key; ties share)
    and ``_n`` (non-null values of the key). Null values get nulls.
    """
    counts = value_counts(df, key, col, buckets)
    frequent = F.col("_k") >= F.col("_n") * FREQUENT
    rank = (F.col("_before") + 1)
    # At most 1 / FREQUENT rows for each key, whatever the number of rows.
    few = F.broadcast(counts.where(frequent).select(key, col, rank.alias("_few"), F.col("_n").alias("_few_n")))
    others = counts.where(~frequent).select(key, col, F.lit(0).alias("_part"), rank.alias("_other"), F.col("_n").alias("_other_n"))
    open_ = F.col(col).isNotNull() & F.col("_few").isNull()
    part = F.when(open_, F.lit(0)).otherwise(1 + F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD))).cast("int")
    ranked = df.join(few, [key, col], "left").withColumn("_part", part).join(others, [key, col, "_part"], "left")
    return ranked.select(*df.columns, F.coalesce("_few", "_other").alias("_rank"), F.coalesce("_few_n", "_other_n").alias("_n"))


def bar_positions(bars: DataFrame, key: str = "symbol", order: str = "bar_idx") -> DataFrame:
    """Adds ``pos``: 0-based position of each row in its key's ``order``.

    For a key whose order values are gap-free (max - min + 1 = count) the
    position is ``order - min``, from a one-row-per-key table; other keys are
    ranked with ``exact_rank``. Rows must be distinct in ``(key, order)``.
    """
    stats = bars.groupBy(key).agg(
        F.min(order).alias("_min"), F.max(order).alias("_max"), F.count("*").alias("_cnt")
    )
    joined = bars.join(stats, key)
    gap_free = F.col("_max") - F.col("_min") + 1 == F.col("_cnt")
    dense = joined.where(gap_free).withColumn("pos", F.col(order) - F.col("_min"))
    other = exact_rank(joined.where(~gap_free), key, order).withColumn("pos", F.col("_rank") - 1).drop("_rank", "_n")
    return dense.unionByName(other).drop("_min", "_max", "_cnt")
