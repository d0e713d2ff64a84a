"""Parse weekly and wide fuel-price file lines, keeping rejected lines apart.

A weekly line is ``date,price``; a wide line is ``date`` and ten prices. Dates
are ``M/d/yyyy`` or ``M/d/yy`` (year 2000 + yy). Each line either parses whole
or is quarantined with the first reason it fails, so accepted plus rejected
lines always add up to all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.dates import us_date

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

FIELD_COUNTS = {"weekly": 2, "wide": 11}


def _decimal(field: Column) -> Column:
    trimmed = F.trim(field)
    return F.when(trimmed.rlike(DECIMAL), trimmed.cast("double"))


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Add ``obs_date``, ``prices`` (array of doubles) and ``reason`` to price lines.

    ``reason`` is null for an accepted line, else one of 'empty', 'field_count',
    'bad_date', 'bad_price' (checked in that order).
    """
    fields = F.split(F.col("line"), ",", -1)
    expected = (
        F.when(F.col("layout") == "weekly", F.lit(FIELD_COUNTS["weekly"]))
        .when(F.col("layout") == "wide", F.lit(FIELD_COUNTS["wide"]))
    )
    values = F.transform(F.slice(fields, 2, 10), _decimal)
    parsed = lines.select(
        "*",
        fields.alias("_fields"),
        expected.alias("_expected"),
    ).select(
        "*",
        us_date(F.get(F.col("_fields"), 0)).alias("obs_date"),
        values.alias("prices"),
    )
    reason = (
        F.when(F.trim(F.col("line")) == "", F.lit("empty"))
        .when(F.col("_expected").isNull() | (F.size("_fields") != F.col("_expected")), F.lit("field_count"))
        .when(F.col("obs_date").isNull(), F.lit("bad_date"))
        .when(F.exists("prices", lambda v: v.isNull()), F.lit("bad_price"))
    )
    return parsed.withColumn("reason", reason).drop("_fields", "_expected")


def weekly_prices(lines: DataFrame) -> DataFrame:
    """Accepted weekly lines: station_id, region, line_no, obs_date, price."""
    parsed = parse_price_lines(lines.filter(F.col("layout") == "weekly"))
    return parsed.filter(F.col("reason").isNull()).select(
        "station_id", "region", "line_no", "obs_date", F.col("prices")[0].alias("price")
    )


def wide_rows(lines: DataFrame) -> DataFrame:
    """Accepted wide lines with the plain mean of their ten values as ``row_mean``."""
    parsed = parse_price_lines(lines.filter(F.col("layout") == "wide"))
    n = F.size("prices")
    return parsed.filter(F.col("reason").isNull()).select(
        "station_id",
        "region",
        "line_no",
        "obs_date",
        "prices",
        (F.aggregate("prices", F.lit(0.0), lambda acc, v: acc + v) / n).alias("row_mean"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line of any layout that the readers reject, with its first reason."""
    return (
        parse_price_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("station_id", "line_no", "line", "reason")
    )
