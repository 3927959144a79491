"""Walk-forward folds: each month is tested with states that are normalised on its past only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.expr import div
from ticklake.operators.normalize import CLIP


def with_folds(bars: DataFrame, gap: int = 100) -> DataFrame:
    """Adds ``fold``, the month that tests a bar (null where the symbol has no training bars yet), and ``trains``, the later
    months that train on it.

    ``bars`` has ``symbol``, ``trade_date`` and ``pos``, the bar's place among its symbol's bars, from 0. A month trains on
    all bars before it but the last ``gap``, so that no window of that length reaches from its bars into training.
    """
    month = F.trunc("trade_date", "month")
    months = bars.groupBy("symbol", month.alias("fold")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("symbol").orderBy("fold").rowsBetween(Window.unboundedPreceding, -1))
    ends = months.select("symbol", "fold", (before - gap).alias("end")).where("end > 0")
    # One row for each symbol, with an entry for each month.
    cuts = ends.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("fold", "end"))).alias("cuts"))
    trains = F.transform(F.filter("cuts", lambda c: c.end > F.col("pos")), lambda c: c.fold)
    tested = F.exists("cuts", lambda c: c.fold == month)
    return bars.join(cuts, "symbol").withColumns({"fold": F.when(tested, month), "trains": trains}).drop("cuts")


def fold_params(folded: DataFrame, columns: list[str]) -> DataFrame:
    """``symbol, fold, feature, mean, std`` of the training bars of every fold, over non-null values (std 1 where null or 0).

    Every bar is read once, for the first fold that trains on it; the moments of a fold are put together from these.
    """
    x = lambda c: F.col(c).cast("double")
    stats = {"n": F.count, "mean": F.avg, "var": F.var_samp, "lo": F.min, "hi": F.max}
    parts = folded.where(F.size("trains") > 0).groupBy("symbol", F.get("trains", F.lit(0)).alias("fold")).agg(
        *[F.struct(*[f(x(c)).alias(s) for s, f in stats.items()]).alias(f"_{c}") for c in columns])
    folds = folded.where("fold is not null").select("symbol", "fold").distinct()
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{c}").alias("s")) for c in columns]))
    rows = folds.join(parts, ["symbol", "fold"], "left").select("symbol", "fold", each.alias("r")).select("symbol", "fold", "r.feature", "r.s.*")
    past = Window.partitionBy("symbol", "feature").orderBy("fold").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    rows = rows.withColumn("base", F.first("mean", ignorenulls=True).over(past))  # sums stay exact near a value of the data
    apart = F.col("mean") - F.col("base")
    squares = F.coalesce(F.col("var") * (F.col("n") - 1), F.lit(0.0)) + F.col("n") * apart * apart
    rows = rows.withColumns({"total": F.sum("n").over(past), "equal": F.min("lo").over(past) == F.max("hi").over(past),
                             "shift": div(F.sum(F.col("n") * apart).over(past), F.sum("n").over(past)), "squares": F.sum(squares).over(past)})
    spread = F.sqrt((F.col("squares") - F.col("total") * F.col("shift") * F.col("shift")) / F.when(F.col("total") > 1, F.col("total") - 1))
    told = ~F.col("equal") & (spread > 0)
    return rows.select("symbol", "fold", "feature", (F.col("base") + F.col("shift")).alias("mean"), F.when(told, spread).otherwise(1.0).alias("std"))


def walk_forward(folded: DataFrame, params: DataFrame, columns: list[str], clip: tuple[float, float] = CLIP) -> DataFrame:
    """``fold, symbol, bar_idx, part, close, state``: a row for the fold that tests a bar and for each that trains on it.

    ``state`` holds the columns, normalised with the fold's parameters and clipped; null becomes 0.
    """
    place = F.array_position(F.array(*map(F.lit, columns)), F.col("feature"))
    fitted = params.groupBy("symbol", "fold").agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "mean", "std"))).alias("fit"))
    uses = F.concat(F.transform("trains", lambda f: F.struct(f.alias("fold"), F.lit("train").alias("part"))),
                    F.array(F.struct("fold", F.lit("test").alias("part"))))
    rows = folded.select("symbol", "bar_idx", "close", F.array(*[F.col(c).cast("double") for c in columns]).alias("x"), F.explode(uses).alias("use"))

    def scaled(value, fit):
        z = (value - fit["mean"]) / fit["std"]
        return F.when(z.isNull(), 0.0).otherwise(F.least(F.greatest(z, F.lit(clip[0])), F.lit(clip[1])))

    return rows.select("symbol", "bar_idx", "close", "x", "use.*").join(fitted, ["symbol", "fold"]).select(
        "fold", "symbol", "bar_idx", "part", "close", F.zip_with("x", "fit", scaled).alias("state"))
