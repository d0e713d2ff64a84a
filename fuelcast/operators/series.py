"""Time-series operators: monthly and yearly reduction, changes, alignment.

All windows here are partitioned by a series key and ordered by month, so each
window partition holds one series' months (bounded by the time span, not by the
data volume). Reductions are plain grouped aggregates with map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.dates import month_start


def yearly_mean(df: DataFrame, keys: list[str], date_col: str, value_col: str,
                avg_name: str = "avg_price", n_name: str = "n") -> DataFrame:
    """Mean of ``value_col`` per key and calendar year, partial years included."""
    return df.groupBy(*keys, F.year(date_col).alias("year")).agg(
        F.avg(value_col).alias(avg_name), F.count(F.lit(1)).alias(n_name)
    )


def monthly_mean(df: DataFrame, keys: list[str], date_col: str, value_col: str,
                 avg_name: str = "avg_price", n_name: str = "n") -> DataFrame:
    """Mean of every value per key and calendar month (month = its first day)."""
    return df.groupBy(*keys, month_start(F.col(date_col)).alias("month")).agg(
        F.avg(value_col).alias(avg_name), F.count(F.lit(1)).alias(n_name)
    )


def monthly_mean_skip_boundary(df: DataFrame, key: str, order_col: str, date_col: str,
                               value_col: str, descending: bool = False) -> DataFrame:
    """A monthly reduction that skips each later month's first reading.

    Readings are taken in ``order_col`` order per ``key`` and grouped into runs
    of the same calendar month. The first run is kept whole; every later run
    loses its first reading; the last run is never emitted. Runs left empty do
    not appear. Output: key, month, avg_price, n.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy(key).orderBy(order)
    month = month_start(F.col(date_col))
    runs = (
        df.select(key, order_col, month.alias("month"), F.col(value_col).alias("_v"))
        .withColumn("_new_run", F.coalesce((F.col("month") != F.lag("month").over(w)).cast("int"), F.lit(1)))
        .withColumn("_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_last_run", F.max("_run").over(Window.partitionBy(key)))
    )
    kept = runs.filter(
        (F.col("_run") < F.col("_last_run")) & ((F.col("_run") == 1) | (F.col("_new_run") == 0))
    )
    return kept.groupBy(key, "_run", "month").agg(
        F.avg("_v").alias("avg_price"), F.count(F.lit(1)).alias("n")
    ).drop("_run")


def period_change(df: DataFrame, keys: list[str], month_col: str, value_col: str) -> DataFrame:
    """Each month's value minus the previous present month's, per key.

    The first month of a key has no row. Output: keys, month, prev_month, delta.
    """
    w = Window.partitionBy(*keys).orderBy(month_col)
    return (
        df.select(
            *keys,
            F.col(month_col).alias("month"),
            F.lag(month_col).over(w).alias("prev_month"),
            (F.col(value_col) - F.lag(value_col).over(w)).alias("delta"),
        )
        .filter(F.col("prev_month").isNotNull())
    )


def align_series(signal: DataFrame, target: DataFrame, keys: list[str], horizon: int = 1) -> DataFrame:
    """Pair the signal change of month m with the target change of month m + horizon.

    Pairing is by calendar month, never by position: a month missing on either
    side yields no row. Output: keys, month, signal_delta, target_month,
    target_delta, plus the signal's prev_month.
    """
    s = signal.select(
        *keys, "month", F.col("prev_month").alias("signal_prev_month"),
        F.col("delta").alias("signal_delta"),
        F.add_months("month", horizon).alias("target_month"),
    )
    t = target.select(*keys, F.col("month").alias("target_month"), F.col("delta").alias("target_delta"))
    return s.join(t, [*keys, "target_month"], "inner").select(
        *keys, "month", "signal_delta", "target_month", "target_delta", "signal_prev_month"
    )


def alignment_audit(left: DataFrame, right: DataFrame, keys: list[str], month_col: str = "month",
                    left_name: str = "signal_only", right_name: str = "target_only") -> DataFrame:
    """Months present in exactly one of two series, labelled by the side that has them."""
    lk = left.select(*keys, month_col).distinct().withColumn("_l", F.lit(True))
    rk = right.select(*keys, month_col).distinct().withColumn("_r", F.lit(True))
    return (
        lk.join(rk, [*keys, month_col], "full_outer")
        .filter(F.col("_l").isNull() | F.col("_r").isNull())
        .select(*keys, month_col, F.when(F.col("_l"), F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"))
    )


def lagged_pairs(signal: DataFrame, target: DataFrame, names: list[str], keys: list[str], lags: range) -> DataFrame:
    """Signal changes beside the target changes that came each of ``lags`` months later.

    Both sides have ``keys``, month and delta; the signal side also ``names``, which tell
    several signals apart. Months pair by the calendar, never by position. Each signal
    row is fanned out once over all lags. Output: names, keys, lag, month, signal_delta, target_delta.
    """
    fanned = signal.select(*names, *keys, "month", F.col("delta").alias("signal_delta"),
                           F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"))
    later = target.select(*keys, F.col("month").alias("_later"), F.col("delta").alias("target_delta"))
    return fanned.withColumn("_later", F.add_months("month", F.col("lag"))).join(later, [*keys, "_later"]).select(
        *names, *keys, "lag", "month", "signal_delta", "target_delta")


def lag_correlations(signal: DataFrame, target: DataFrame, names: list[str], keys: list[str], max_lag: int) -> DataFrame:
    """Pearson correlation of signal changes with target changes 0 to ``max_lag`` months later.

    Every correlation comes from one grouped sum of co-moments over ``lagged_pairs``.
    Output: names, keys, lag, n, corr; corr is null if a side is constant.
    """
    x, y = "signal_delta", "target_delta"
    sums = lagged_pairs(signal, target, names, keys, range(max_lag + 1)).groupBy(*names, *keys, "lag").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_xy"), F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"), ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_varies"))
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("_xy"), F.col("_sx") * F.col("_sy"))))
    return sums.select(*names, *keys, "lag", "n", F.when(F.col("_varies"), corr).alias("corr"))


def shift_significance(df: DataFrame, keys: list[str], order: str, score: str, up: str, tie: float = 1e-9) -> DataFrame:
    """How well ``score`` ranks the rows with ``up`` (0 or 1) above the others, and how often chance does as well.

    Series with seasons and trends repeat themselves, so shuffled labels would make too
    weak a null case. Instead the labels are shifted against the scores by every number of
    steps along ``order``, wrapping at the end. p_value is the share of shifts, none
    included, whose AUC is as far from 0.5. Scores less than ``tie`` apart are tied.

    A row's rank doesn't depend on the labels, so each shift only adds up ranks. That takes
    a row per shift and up row: the square of a series' months, whatever the data volume.
    Output: keys, n, n_up, auc, p_value; the last two are null if all rows or none are up.
    """
    group = ", ".join(f"`{k}`" for k in keys)
    below = f"count(*) OVER (PARTITION BY {group} ORDER BY `{score}` RANGE BETWEEN UNBOUNDED PRECEDING AND {{}})"
    whole = Window.partitionBy(*keys)
    ranked = df.select(
        *keys, F.col(up).cast("bigint").alias("_up"),
        (F.row_number().over(whole.orderBy(order)) - 1).alias("_at"), F.count(F.lit(1)).over(whole).alias("n"),
        # Rows below this one plus half of those tied with it.
        F.expr(f"({below.format(f'{tie}D PRECEDING')} + {below.format(f'{tie}D FOLLOWING')} - 1) / 2D").alias("_rank"))
    shifted = ranked.select(*keys, "n", "_rank", F.col("_at").alias("_from"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("_shift"))
    ups = ranked.filter("_up = 1").select(*keys, F.col("_at").alias("_to"))
    sums = shifted.withColumn("_to", (F.col("_from") + F.col("_shift")) % F.col("n")).join(ups, [*keys, "_to"]).groupBy(
        *keys, "n", "_shift").agg(F.sum("_rank").alias("_ranks"), F.count(F.lit(1)).alias("n_up"))
    n_up = F.col("n_up")
    aucs = sums.withColumn("_auc", F.try_divide(F.col("_ranks") - n_up * (n_up - 1) / 2, n_up * (F.col("n") - n_up)))
    own = aucs.filter("_shift = 0").select(*keys, F.col("_auc").alias("auc"))
    chance = aucs.join(own, keys).groupBy(*keys).agg(
        F.first("auc").alias("auc"),
        F.avg((F.abs(F.col("_auc") - 0.5) >= F.abs(F.col("auc") - 0.5) - 1e-9).cast("int")).alias("p_value"))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(up).cast("bigint")).alias("n_up")).join(chance, keys, "left")
