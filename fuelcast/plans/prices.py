"""Fuel-price jobs: yearly and monthly means, changes, quantiles, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.functions.dates import month_start
from fuelcast.operators import series
from fuelcast.session import stage_path
from fuelcast.sources.keyed_files import read_keyed_text, require_same
from fuelcast.sources.price_files import rejected_lines, weekly_prices, wide_rows
from fuelcast.sources.sinks import write_keyed_text, write_stage
from fuelcast.sources.tables import read_table

# Shared DuckDB text for the accepted weekly and wide lines; the query SQL below
# builds on it. Dates: M/d/yyyy, else M/d/yy as 2000 + yy.
PRICE_LINES_SQL = r"""
parts AS (
  SELECT station_id, region, layout, line_no, line,
         string_split(line, ',') AS f,
         regexp_extract(string_split(line, ',')[1], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', ['m', 'd', 'y']) AS dp
  FROM price_lines
),
dated AS (
  SELECT *,
    CASE WHEN dp.m <> '' THEN try_strptime(
      printf('%04d-%02d-%02d',
             CASE WHEN length(dp.y) = 2 THEN 2000 + TRY_CAST(dp.y AS INT) ELSE TRY_CAST(dp.y AS INT) END,
             TRY_CAST(dp.m AS INT), TRY_CAST(dp.d AS INT)), '%Y-%m-%d')::DATE END AS obs_date,
    list_transform(f[2:], lambda v: CASE WHEN regexp_full_match(trim(v, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                    THEN TRY_CAST(trim(v, ' ') AS DOUBLE) END) AS vals
  FROM parts
),
checked AS (
  SELECT *, CASE
    WHEN trim(line, ' ') = '' THEN 'empty'
    WHEN len(f) <> CASE layout WHEN 'weekly' THEN 2 WHEN 'wide' THEN 11 END
         OR layout NOT IN ('weekly', 'wide') THEN 'field_count'
    WHEN obs_date IS NULL THEN 'bad_date'
    WHEN list_count(vals) <> len(vals) THEN 'bad_price'
  END AS reason
  FROM dated
),
weekly AS (
  SELECT station_id, region, line_no, obs_date, vals[1] AS price
  FROM checked WHERE layout = 'weekly' AND reason IS NULL
),
wide AS (
  SELECT station_id, region, line_no, obs_date, list_sum(vals) / 10.0 AS row_mean
  FROM checked WHERE layout = 'wide' AND reason IS NULL
)
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_lines")


def regional_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly price per station and calendar year, partial years included.

    Reads the weekly price files with a fixed schema, quarantines lines that do
    not parse, saves the yearly means as a stage and writes ``year<TAB>mean``
    lines in year order, one output folder per station.
    """
    lines = _lines(spark, data_dir)
    prices = weekly_prices(lines)
    yearly = series.yearly_mean(prices, ["station_id", "region"], "obs_date", "price", n_name="n_weeks")
    out = stage_path(spark, "regional_yearly_prices", data_dir)
    write_stage(rejected_lines(lines.filter(F.col("layout") == "weekly")), f"{out}/quarantine")
    saved = write_stage(yearly.select("station_id", "region", "year", "avg_price", "n_weeks"), f"{out}/yearly")
    write_keyed_text(saved, f"{out}/keyed", "station_id", "year", "avg_price")
    return saved


REGIONAL_YEARLY_PRICES_SQL = f"""
WITH {PRICE_LINES_SQL}
SELECT station_id, region, CAST(year(obs_date) AS INT) AS year, avg(price) AS avg_price, count(*) AS n_weeks
FROM weekly GROUP BY ALL
"""


def wide_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean of the per-row mean of wide (ten-value) price lines.

    A row with any missing value is rejected whole, which differs from
    averaging all present values. Quarantines rejected lines and writes
    ``year<TAB>mean`` lines per station.
    """
    lines = _lines(spark, data_dir)
    rows = wide_rows(lines)
    yearly = series.yearly_mean(rows, ["station_id"], "obs_date", "row_mean", n_name="n_rows")
    out = stage_path(spark, "wide_yearly_prices", data_dir)
    write_stage(rejected_lines(lines.filter(F.col("layout") == "wide")), f"{out}/quarantine")
    saved = write_stage(yearly.select("station_id", "year", "avg_price", "n_rows"), f"{out}/yearly")
    write_keyed_text(saved, f"{out}/keyed", "station_id", "year", "avg_price")
    return saved


WIDE_YEARLY_PRICES_SQL = f"""
WITH {PRICE_LINES_SQL}
SELECT station_id, CAST(year(obs_date) AS INT) AS year, avg(row_mean) AS avg_price, count(*) AS n_rows
FROM wide GROUP BY ALL
"""


def saved_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved yearly price files of both layouts, read back into one lookup by station and year.

    Runs both yearly jobs, reads the files they wrote and raises ValueError if a
    line is missing, surplus, repeated, unreadable or different from the results.
    """
    saved, computed = [], []
    for layout, job in (("weekly", regional_yearly_prices), ("wide", wide_yearly_prices)):
        result = job(spark, data_dir)
        files = read_keyed_text(spark, f"{stage_path(spark, job.__name__, data_dir)}/keyed", "station_id", "year", "avg_price")
        saved.append(files.select(F.lit(layout).alias("layout"), "station_id", "year", "avg_price"))
        computed.append(result.select(F.lit(layout).alias("layout"), "station_id", "year", "avg_price"))
    lookup = saved[0].unionByName(saved[1])
    require_same(lookup, computed[0].unionByName(computed[1]), ["layout", "station_id", "year"], "avg_price")
    return lookup


SAVED_YEARLY_PRICES_SQL = f"""
WITH {PRICE_LINES_SQL}
SELECT 'weekly' AS layout, station_id, CAST(year(obs_date) AS INT) AS year, avg(price) AS avg_price FROM weekly GROUP BY ALL
UNION ALL
SELECT 'wide', station_id, CAST(year(obs_date) AS INT), avg(row_mean) FROM wide GROUP BY ALL
"""


def weekly_price_outliers(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Weekly prices more than ``limit`` spreads away from their station's mean of the same month.

    A station's spread is the root mean square of such deviations over all its accepted
    lines. The other accepted prices are saved as the cleaned series.
    """
    accepted = weekly_prices(_lines(spark, data_dir))
    month = accepted.groupBy("station_id", month_start(F.col("obs_date")).alias("month")).agg(
        F.avg("price").alias("month_mean"))
    dated = accepted.withColumn("month", month_start(F.col("obs_date"))).join(month, ["station_id", "month"]).withColumn(
        "deviation", F.col("price") - F.col("month_mean"))
    spread = dated.groupBy("station_id").agg(F.sqrt(F.avg(F.col("deviation") * F.col("deviation"))).alias("spread"))
    far = (F.abs("deviation") > limit * F.col("spread")) & (F.abs("deviation") >= 1e-9)
    out = stage_path(spark, f"weekly_price_outliers_{limit}", data_dir)
    judged = write_stage(dated.join(spread, "station_id").withColumn("outlier", far), f"{out}/judged")
    write_stage(judged.filter(~F.col("outlier")).select(*accepted.columns), f"{out}/cleaned")
    return judged.filter(F.col("outlier")).select(
        "station_id", "line_no", "region", "obs_date", "price", "month_mean", "deviation", "spread")


WEEKLY_PRICE_OUTLIERS_SQL = f"""
WITH {PRICE_LINES_SQL},
d AS (SELECT *, avg(price) OVER (PARTITION BY station_id, date_trunc('month', obs_date)) AS month_mean FROM weekly),
s AS (SELECT *, price - month_mean AS deviation,
             sqrt(avg((price - month_mean) * (price - month_mean)) OVER (PARTITION BY station_id)) AS spread FROM d)
SELECT station_id, line_no, region, obs_date, price, month_mean, deviation, spread FROM s
WHERE abs(deviation) > 3 * spread AND abs(deviation) >= 1e-9
"""


def price_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price line the readers reject, with the first reason it fails."""
    return rejected_lines(_lines(spark, data_dir))


PRICE_LINE_QUARANTINE_SQL = f"""
WITH {PRICE_LINES_SQL}
SELECT station_id, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""


def monthly_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of all accepted weekly prices per region (every month with data)."""
    prices = weekly_prices(_lines(spark, data_dir))
    return series.monthly_mean(prices, ["region"], "obs_date", "price")


MONTHLY_PRICE_MEANS_SQL = f"""
WITH {PRICE_LINES_SQL}
SELECT region, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(price) AS avg_price, count(*) AS n
FROM weekly GROUP BY ALL
"""


def monthly_price_means_skip_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project's original monthly reduction, kept for reproducing its numbers.

    Per station, oldest line first: each month after the first loses its first
    reading and the last month is never emitted.
    """
    prices = weekly_prices(_lines(spark, data_dir))
    return series.monthly_mean_skip_boundary(prices, "station_id", "line_no", "obs_date", "price",
                                             descending=True)


MONTHLY_PRICE_MEANS_SKIP_BOUNDARY_SQL = f"""
WITH {PRICE_LINES_SQL},
o AS (
  SELECT station_id, line_no, CAST(date_trunc('month', obs_date) AS DATE) AS month, price,
         lag(CAST(date_trunc('month', obs_date) AS DATE)) OVER (PARTITION BY station_id ORDER BY line_no DESC) AS pm
  FROM weekly
),
r AS (
  SELECT *, CASE WHEN pm IS NULL OR pm <> month THEN 1 ELSE 0 END AS new_run FROM o
),
r2 AS (
  SELECT *, sum(new_run) OVER (PARTITION BY station_id ORDER BY line_no DESC ROWS UNBOUNDED PRECEDING) AS run FROM r
),
r3 AS (SELECT *, max(run) OVER (PARTITION BY station_id) AS last_run FROM r2)
SELECT station_id, month, avg(price) AS avg_price, count(*) AS n
FROM r3 WHERE run < last_run AND (run = 1 OR new_run = 0)
GROUP BY station_id, run, month
"""


def monthly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each region's monthly mean price."""
    return series.period_change(monthly_price_means(spark, data_dir), ["region"], "month", "avg_price")


MONTHLY_PRICE_CHANGES_SQL = f"""
WITH {PRICE_LINES_SQL},
m AS (
  SELECT region, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(price) AS avg_price
  FROM weekly GROUP BY ALL
),
c AS (
  SELECT region, month, lag(month) OVER w AS prev_month, avg_price - lag(avg_price) OVER w AS delta
  FROM m WINDOW w AS (PARTITION BY region ORDER BY month)
)
SELECT * FROM c WHERE prev_month IS NOT NULL
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly prices per region and year.

    Uses Spark's mergeable quantile sketch (relative rank error 1e-4), so the
    work stays a partial-then-final aggregate even for very large groups; n is exact.
    """
    prices = weekly_prices(_lines(spark, data_dir))
    q = F.percentile_approx("price", [0.5, 0.9], 10000)
    return (
        prices.groupBy("region", F.year("obs_date").alias("year"))
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
        .select("region", "year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "n")
    )


def regional_price_change(spark: SparkSession, data_dir: str, from_year: int = 2001,
                          to_year: int = 2003) -> DataFrame:
    """Mean accepted weekly price of each region in two years and their difference.

    A year with no prices gives a null mean and a null change.
    """
    prices = weekly_prices(_lines(spark, data_dir)).withColumn("_y", F.year("obs_date"))
    return prices.groupBy("region").agg(
        F.avg(F.when(F.col("_y") == from_year, F.col("price"))).alias(f"avg_{from_year}"),
        F.avg(F.when(F.col("_y") == to_year, F.col("price"))).alias(f"avg_{to_year}"),
    ).withColumn("change", F.col(f"avg_{to_year}") - F.col(f"avg_{from_year}"))


REGIONAL_PRICE_CHANGE_SQL = f"""
WITH {PRICE_LINES_SQL}
SELECT region,
       avg(price) FILTER (WHERE year(obs_date) = 2001) AS avg_2001,
       avg(price) FILTER (WHERE year(obs_date) = 2003) AS avg_2003,
       avg(price) FILTER (WHERE year(obs_date) = 2003) - avg(price) FILTER (WHERE year(obs_date) = 2001) AS change
FROM weekly GROUP BY region
"""


def price_file_coverage(spark: SparkSession, data_dir: str, gap_days: int = 7) -> DataFrame:
    """Per price file: its span, accepted and rejected lines, week gaps and repeated dates.

    A gap is a pair of consecutive accepted dates (in date order) more than
    ``gap_days`` apart; a repeated date is a date with more than one accepted
    line. The window runs per station, whose lines are bounded by its time span.
    """
    from pyspark.sql import Window

    from fuelcast.sources.price_files import parse_price_lines

    parsed = parse_price_lines(_lines(spark, data_dir))
    per = parsed.groupBy("station_id", "region", "layout").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_accepted"),
        F.min(F.when(F.col("reason").isNull(), F.col("obs_date"))).alias("first_date"),
        F.max(F.when(F.col("reason").isNull(), F.col("obs_date"))).alias("last_date"),
    )
    dates = parsed.filter(F.col("reason").isNull()).groupBy("station_id", "obs_date").agg(
        F.count(F.lit(1)).alias("_k")
    )
    w = Window.partitionBy("station_id").orderBy("obs_date")
    gaps = dates.withColumn("_gap", F.datediff("obs_date", F.lag("obs_date").over(w)) > gap_days).groupBy(
        "station_id"
    ).agg(F.count_if(F.col("_gap")).alias("n_gaps"), F.count_if(F.col("_k") > 1).alias("n_repeated_dates"))
    return per.join(gaps, "station_id", "left").select(
        "station_id", "region", "layout", "first_date", "last_date", "n_lines", "n_accepted",
        (F.col("n_lines") - F.col("n_accepted")).alias("n_rejected"),
        F.coalesce("n_gaps", F.lit(0)).cast("bigint").alias("n_gaps"),
        F.coalesce("n_repeated_dates", F.lit(0)).cast("bigint").alias("n_repeated_dates"),
    )


PRICE_FILE_COVERAGE_SQL = f"""
WITH {PRICE_LINES_SQL},
per AS (
  SELECT station_id, region, layout, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
         min(obs_date) FILTER (WHERE reason IS NULL) AS first_date, max(obs_date) FILTER (WHERE reason IS NULL) AS last_date
  FROM checked GROUP BY ALL
),
dates AS (SELECT station_id, obs_date, count(*) AS k FROM checked WHERE reason IS NULL GROUP BY ALL),
gaps AS (
  SELECT station_id, count(*) FILTER (WHERE gap) AS n_gaps, count(*) FILTER (WHERE k > 1) AS n_repeated_dates
  FROM (SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) > 7 AS gap FROM dates)
  GROUP BY station_id
)
SELECT p.station_id, p.region, p.layout, p.first_date, p.last_date, p.n_lines, p.n_accepted,
       p.n_lines - p.n_accepted AS n_rejected, coalesce(g.n_gaps, 0) AS n_gaps,
       coalesce(g.n_repeated_dates, 0) AS n_repeated_dates
FROM per p LEFT JOIN gaps g USING (station_id)
"""
