"""Forecast jobs: what temperature and news sentiment say about the months ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.functions.dates import month_start, utc_date_of_millis
from fuelcast.functions.text import ascii_lower_bytes
from fuelcast.operators import series
from fuelcast.operators.ml import naive_bayes_rolling, series_auc
from fuelcast.operators.ordering import stratified_folds
from fuelcast.plans import climate, news, prices, studies
from fuelcast.session import stage_path
from fuelcast.sources.sinks import saved_or_built

REGIONS = (1, 5)  # region 0 is the city series
FEATURES = ["year", "start_month", "end_month", "delta"]


def _price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.monthly_price_changes(spark, data_dir).filter(F.col("region").between(*REGIONS))


def price_direction_forecasts(spark: SparkSession, data_dir: str, min_train: int = 24) -> DataFrame:
    """Each region's chance of a price rise next month, told from temperature at the end of each month.

    Every forecast uses only labels known by then, so later months never change an
    earlier one. The newest months have a forecast and no label yet.
    """
    signal = climate.monthly_temperature_changes(spark, data_dir).filter(F.col("region").between(*REGIONS))
    target = _price_changes(spark, data_dir).select(
        "region", F.col("month").alias("target_month"), (F.col("delta") > 1e-9).cast("int").alias("label"))
    rows = signal.select(
        "region", "month", F.add_months("month", 1).alias("target_month"), F.year("month").alias("year"),
        F.month("prev_month").alias("start_month"), F.month("month").alias("end_month"), "delta",
    ).join(target, ["region", "target_month"], "left")
    scored = naive_bayes_rolling(rows, ["region"], "month", FEATURES, min_train=min_train)
    return scored.filter(F.col("n_train") >= min_train).select("region", "month", "target_month", "n_train", "score", "label")


def _signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature and sentiment changes (signal, region, month, delta); sentiment is national and counts for every region."""
    temperature = climate.monthly_temperature_changes(spark, data_dir).select("region", "month", "delta")
    index = news.monthly_sentiment_index(spark, data_dir).select(
        F.lit("national").alias("series"), F.make_date("year", "month", F.lit(1)).alias("month"), "avg_score")
    sentiment = series.period_change(index, ["series"], "month", "avg_score").select(
        F.explode(F.sequence(F.lit(REGIONS[0]), F.lit(REGIONS[1]))).alias("region"), "month", "delta")
    return temperature.withColumn("signal", F.lit("temperature")).unionByName(sentiment.withColumn("signal", F.lit("sentiment")))


def signal_lag_correlations(spark: SparkSession, data_dir: str, max_lag: int = 12) -> DataFrame:
    """Correlation of temperature and sentiment changes with price changes 0 to ``max_lag`` months later, per region."""
    return series.lag_correlations(_signal_changes(spark, data_dir), _price_changes(spark, data_dir), ["signal"], ["region"], max_lag)


def _next_month_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each signal change beside whether the region's price rose in the month after (up, 0 or 1)."""
    pairs = series.lagged_pairs(_signal_changes(spark, data_dir), _price_changes(spark, data_dir), ["signal"], ["region"], range(1, 2))
    return pairs.select("signal", "region", "month", "signal_delta", (F.col("target_delta") > 1e-9).cast("int").alias("up"))


def signal_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a signal's change tell next month's price direction better than chance?

    Chance keeps the seasons and trends of both series; see ``series.shift_significance``.
    """
    return series.shift_significance(_next_month_pairs(spark, data_dir), ["signal", "region"], "month", "signal_delta", "up").select(
        "signal", "region", "n", "n_up", "auc", "p_value")


def combined_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and sentiment change of each region and month with next month's price direction and a fold. Saved as a stage."""
    def build():
        table = _next_month_pairs(spark, data_dir).groupBy("region", "month", F.col("up").alias("label")).pivot(
            "signal", ["temperature", "sentiment"]).agg(F.first("signal_delta")).dropna()
        return stratified_folds(table, "label", ["month"], group_cols=["region"], bounded_groups=True)

    return saved_or_built(spark, stage_path(spark, "combined_training_table", data_dir), build)


def compare_signals(table: DataFrame) -> DataFrame:
    """Held-out AUC per region, signals used, classifier and fold, with the fold's label counts.

    Fold 0 holds the counts' sums and the mean AUC. A fold that lacks a class, or that
    holds all rows of its region, has no AUC.
    """
    # A signal that isn't used is constant 0, which changes no model, so all sets are fitted in the same passes.
    signals = ["temperature", "sentiment"]
    sets = F.explode(F.array(*[F.lit(s) for s in (*signals, "both")]))
    used = table.select("region", "fold", "label", *signals, sets.alias("features")).select(
        "region", "features", "fold", "label",
        *[F.when(F.col("features").isin(s, "both"), F.col(s)).otherwise(0.0).alias(s) for s in signals])
    groups = ["region", "features", "model"]
    aucs = series_auc(studies.all_models(used, ["region", "features"], signals), [*groups, "fold"])

    sizes = table.groupBy("region").agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.count_if((F.col("fold") == f) & (F.col("label") == 1)).alias("n_pos"),
                 F.count_if((F.col("fold") == f) & (F.col("label") == 0)).alias("n_neg")).alias(f"_{f}") for f in range(1, 6)])
    folds = sizes.select("region", "n", F.posexplode(F.array(*[f"_{f}" for f in range(1, 6)])).alias("at", "size")).select(
        "region", "n", (F.col("at") + 1).alias("fold"), "size.*")
    rows = folds.withColumn("features", sets).withColumn("model", F.explode(F.array(*[F.lit(m) for m in studies.MODELS])))
    per_fold = rows.join(aucs, [*groups, "fold"], "left").select(
        *groups, "fold", "n_pos", "n_neg", F.when(F.col("n_pos") + F.col("n_neg") < F.col("n"), F.col("auc")).alias("auc"))
    mean = per_fold.groupBy(*groups).agg(
        F.lit(0).alias("fold"), F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"), F.avg("auc").alias("auc"))
    return per_fold.unionByName(mean)


def combined_signal_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do temperature and sentiment together tell next month's price direction better than either alone?"""
    return compare_signals(combined_training_table(spark, data_dir)).select(
        "region", "features", "model", "fold", "n_pos", "n_neg", "auc")


def price_move_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of fuel articles by how much more often they come before a price rise than before a fall.

    An article counts as up or down by the national price change of the month after its own.
    ``lift`` compares the shares of up and down articles that hold the word; above 1, rises follow.
    """
    changes = series.period_change(studies.national_monthly_prices(spark, data_dir), ["series"], "month", "avg_price")
    moves = changes.select(F.add_months("month", -1).alias("month"), (F.col("delta") > 1e-9).cast("int").alias("up"))
    pages = news.page_fetch_stage(spark, data_dir).filter(F.col("content").isNotNull() & F.col("ts_ms").isNotNull())
    articles = pages.select("content", month_start(utc_date_of_millis(F.col("ts_ms"))).alias("month")).join(moves, "month")
    held = articles.select("up", F.explode(F.array_distinct(
        F.regexp_extract_all(ascii_lower_bytes(F.col("content")), F.lit("[a-z]+"), F.lit(0)))).alias("word"))
    counts = held.groupBy("word").agg(F.sum("up").alias("n_up"), F.sum(1 - F.col("up")).alias("n_down"))
    n_up, n_down = (n or 0 for n in articles.agg(F.sum("up"), F.sum(1 - F.col("up"))).first())
    return counts.select("word", "n_up", "n_down", (
        ((F.col("n_up") + 1) / (n_up + 2)) / ((F.col("n_down") + 1) / (n_down + 2))).alias("lift"))
