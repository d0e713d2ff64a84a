"""Words before price moves on invented articles, counted by hand."""

import datetime as dt
import tempfile

from fuelcast.plans import forecasts
from fuelcast.sources.tables import SCHEMAS


def test_words_before_rises_and_falls(spark):
    folder = tempfile.mkdtemp(prefix="input-")
    # The price rises in March, falls in April and stays in May.
    prices = [(1, 1, "weekly", 1, "Week of,price")] + [
        (1, 1, "weekly", k + 2, f"{m}/5/2014,{p}") for k, (m, p) in enumerate([(2, 1.0), (3, 2.0), (4, 1.5), (5, 1.5)])]
    spark.createDataFrame(prices, SCHEMAS["price_lines"]).write.parquet(f"{folder}/price_lines.parquet")
    at = dt.datetime(2014, 1, 1)
    pages = {1: (2, b"Oil oil <b>strike</b>"), 2: (2, b"str\xc3\xa9ike"), 3: (3, b"oil GLUT"), 4: (4, b""), 5: (5, b"late")}
    heads = [(i, "oil", "http://a.example", None, "b", None, None, int(dt.datetime(2014, m, 9, tzinfo=dt.UTC).timestamp() * 1000), at)
             for i, (m, _) in pages.items()]
    spark.createDataFrame(heads, SCHEMAS["headlines"]).write.parquet(f"{folder}/headlines.parquet")
    fetches = [(i, i, "http://a.example", at, 200, c) for i, (_, c) in pages.items()]
    spark.createDataFrame(fetches, SCHEMAS["page_fetches"]).write.parquet(f"{folder}/page_fetches.parquet")
    got = {r["word"]: (r["n_up"], r["n_down"], round(r["lift"], 9)) for r in forecasts.price_move_words(spark, folder).collect()}
    # Two articles come before the rise, two before a fall or no change; the last month has no next price.
    assert got == {"oil": (1, 1, 1.0), "b": (1, 0, 2.0), "strike": (2, 0, 3.0), "glut": (0, 1, 0.5)}
