"""Text folding, URL repair, keyword filter, stem scores and time-series steps on small inputs."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from fuelcast.functions.dates import utc_date_of_millis
from fuelcast.functions.text import any_token_in, clean_url, nfkd_ascii, stem_score, strip_non_ascii
from fuelcast.operators import series
from fuelcast.operators.news import FUEL_WORDS, keyword_filter
from fuelcast.plans import news
from fuelcast.sources.price_files import rejected_lines, weekly_prices, wide_rows
from tests.conftest import data_root


def test_ascii_folding(spark):
    # Made-up titles for the test.
    df = spark.createDataFrame([("café",), ("ﬁne",), ("ｇas",), ("“quoted”",), ("plain",)], "t string")
    got = {r.t: (r.a, r.b) for r in df.select("t", nfkd_ascii(F.col("t")).alias("a"),
                                               strip_non_ascii(F.col("t")).alias("b")).collect()}
    assert got["café"] == ("cafe", "caf")
    assert got["ﬁne"] == ("fine", "ne")
    assert got["ｇas"] == ("gas", "as")
    assert got["“quoted”"] == ("quoted", "quoted")
    assert got["plain"] == ("plain", "plain")


def test_clean_url_examples_and_idempotence(spark):
    # Made-up feed URLs for the test, with junk before the scheme on purpose.
    df = spark.createDataFrame([("→ http://a.example/é1",), ("url: https://b.example/x",), ("www.c.example/y",),
                                (None,)], "u string")
    rows = df.select("u", clean_url(F.col("u")).alias("c")).select("u", "c", clean_url(F.col("c")).alias("cc")).collect()
    got = {r.u: r.c for r in rows}
    assert got["→ http://a.example/é1"] == "http://a.example/1"
    assert got["url: https://b.example/x"] == "https://b.example/x"
    assert got["www.c.example/y"] is None and got[None] is None
    assert all(r.c == r.cc for r in rows)


def test_keyword_filter_is_exact_and_case_sensitive(spark):
    # Made-up headlines for the test.
    titles = ["cheap gas now", "gás leak", "Gas up", "gas, again", "at the pump", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    kept = [r.title for r in keyword_filter(df, "title", ["gas", "the pump"]).collect()]
    assert sorted(kept) == ["cheap gas now", "gás leak"]


def test_stem_scores_count_each_stem(spark):
    # Made-up page texts for the test.
    df = spark.createDataFrame([("Risen",), ("GOOD below",), ("",), (None,)], "t string")
    s = stem_score(F.lower(F.col("t")), ["good", "low"], ["rise", "risen"])
    got = {r.t: r.s for r in df.select("t", s.alias("s")).collect()}
    assert got == {"Risen": -2, "GOOD below": 2, "": 0, None: None}


def test_utc_month_boundary(spark):
    df = spark.createDataFrame([(1296518399999,), (1296518400000,)], "ms long")
    got = [r.d for r in df.select(utc_date_of_millis(F.col("ms")).alias("d")).orderBy("ms").collect()]
    assert got == [dt.date(2011, 1, 31), dt.date(2011, 2, 1)]


def _fold(t):
    return unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode("ascii")


def test_fuel_index_matches_python_brute_force(spark):
    folder = f"{data_root()}/sf0.01"
    got = {tuple(r) for r in news.fuel_headline_index(spark, folder).collect()}
    pdf = spark.read.parquet(f"{folder}/headlines.parquet").toPandas()
    want = set()
    for r in pdf.itertuples():
        if r.title is None:
            continue
        if set(_fold(r.title).split(" ")) & set(FUEL_WORDS):
            want.add((r.id, r.title, r.url, r.category, None if r.ts_ms != r.ts_ms else int(r.ts_ms)))
    def norm(rows):
        return {tuple(None if (isinstance(v, float) and v != v) else v for v in t) for t in rows}

    assert norm(got) == norm(want)


def test_page_scores_match_python_brute_force(spark):
    folder = f"{data_root()}/sf0.01"
    got = {r.fetch_id: r.score for r in news.page_lexicon_scores(spark, folder).collect()}
    pdf = spark.read.parquet(f"{folder}/page_fetches.parquet").toPandas()
    pos = ["happy", "glad", "good", "slip", "save", "low", "downturn", "slid", "decreas"]
    neg = ["sad", "upset", "bad", "mad", "spike", "increase", "rise", "rose", "risen", "high", "soar"]
    for r in pdf.itertuples():
        if r.content is None:
            assert got[r.fetch_id] is None
            continue
        text = bytes(b for b in bytes(r.content) if b < 128).decode("ascii").lower()
        assert got[r.fetch_id] == sum(text.count(s) for s in pos) - sum(text.count(s) for s in neg)


def _price_lines(spark, lines, layout="weekly"):
    return spark.createDataFrame([(1, 1, layout, i + 1, l) for i, l in enumerate(lines)],
                                 "station_id long, region int, layout string, line_no long, line string")


def test_weekly_prices_and_yearly_mean(spark):
    # Made-up price-file lines for the test, including a header and a broken line.
    lines = _price_lines(spark, ["Week of,Series", "1/3/2011,3.0", "01/10/2011,4.0 ", "1/17/2011,", "1/2/2012,5.0"])
    yearly = series.yearly_mean(weekly_prices(lines), ["station_id"], "obs_date", "price")
    assert {r.year: r.avg_price for r in yearly.collect()} == {2011: 3.5, 2012: 5.0}
    reasons = sorted(r.reason for r in rejected_lines(lines).collect())
    assert reasons == ["bad_date", "bad_price"]


def test_wide_rows_reject_incomplete_rows(spark):
    lines = _price_lines(spark, ["7/4/11," + ",".join(str(v) for v in range(1, 11)),
                                 "7/11/11,1,2,3,,5,6,7,8,9,10", "7/4/99,1,1,1,1,1,1,1,1,1,1"], "wide")
    rows = {r.obs_date: r.row_mean for r in wide_rows(lines).collect()}
    assert rows == {dt.date(2011, 7, 4): 5.5, dt.date(2099, 7, 4): 1.0}


def test_skip_boundary_monthly_mean(spark):
    vals = [(1, "2011-01-03", 1.0), (2, "2011-01-10", 3.0), (3, "2011-02-07", 10.0), (4, "2011-02-14", 4.0),
            (5, "2011-02-21", 6.0), (6, "2011-03-07", 7.0), (7, "2011-03-14", 9.0)]
    df = spark.createDataFrame([(1, n, dt.date.fromisoformat(d), v) for n, d, v in vals],
                               "station_id long, line_no long, obs_date date, price double")
    out = series.monthly_mean_skip_boundary(df, "station_id", "line_no", "obs_date", "price")
    assert {r.month: r.avg_price for r in out.collect()} == {dt.date(2011, 1, 1): 2.0, dt.date(2011, 2, 1): 5.0}
    plain = series.monthly_mean(df, ["station_id"], "obs_date", "price")
    assert sorted(round(r.avg_price, 4) for r in plain.collect()) == [2.0, 6.6667, 8.0]


def test_period_change_and_alignment(spark):
    months = [("2010-11-01", 5.0), ("2010-12-01", 7.0), ("2011-01-01", 7.0), ("2011-02-01", 4.0)]
    df = spark.createDataFrame([(0, dt.date.fromisoformat(m), v) for m, v in months], "k int, month date, v double")
    ch = series.period_change(df, ["k"], "month", "v").orderBy("month").collect()
    assert [r.delta for r in ch] == [2.0, 0.0, -3.0]
    sig = spark.createDataFrame([(0, dt.date(2011, m, 1), dt.date(2011, m - 1, 1), float(d)) for m, d in [(2, 1), (3, 2), (4, 3)]],
                                "k int, month date, prev_month date, delta double")
    tgt = spark.createDataFrame([(0, dt.date(2011, m, 1), dt.date(2011, m - 1, 1), float(d)) for m, d in [(2, -1), (3, 5), (4, -2)]],
                                "k int, month date, prev_month date, delta double")
    one = sorted((r.signal_delta, r.target_delta) for r in series.align_series(sig, tgt, ["k"], 1).collect())
    assert one == [(1.0, 5.0), (2.0, -2.0)]
    assert series.align_series(sig, tgt, ["k"], 0).count() == 3
    audit = series.alignment_audit(sig, tgt.filter(F.month("month") != 3), ["k"]).collect()
    assert [(r.month.month, r.side) for r in audit] == [(3, "signal_only")]


def test_any_token_handles_null(spark):
    df = spark.createDataFrame([(None,), ("oil",)], "t string")
    assert [r.m for r in df.select(any_token_in(F.col("t"), ["oil"]).alias("m")).collect()] == [False, True]


def test_lag_correlations_equal_plain_ones(spark):
    import numpy as np
    rng = np.random.default_rng(2)
    months = [dt.date(2000 + m // 12, m % 12 + 1, 1) for m in range(30)]
    signal = {(r, m): float(rng.normal()) for r in (1, 2) for m in months if rng.random() < 0.8}
    target = {(r, m): float(rng.normal()) for r in (1, 2, 3) for m in months if rng.random() < 0.8}
    signal |= {(3, months[0]): 1.0, (3, months[1]): 1.0}

    def frame(values):
        return spark.createDataFrame([("s", r, m, v) for (r, m), v in values.items()], "signal string, region int, month date, delta double")

    out = series.lag_correlations(frame(signal), frame(target).drop("signal"), ["signal"], ["region"], 12)
    got = {(r["region"], r["lag"]): (r["n"], r["corr"]) for r in out.collect()}
    for region in (1, 2, 3):
        for lag in range(13):
            pairs = [(v, target[region, months[i + lag]]) for (r, m), v in signal.items() if r == region
                     for i in [months.index(m)] if i + lag < 30 and (region, months[i + lag]) in target]
            if not pairs:
                assert (region, lag) not in got
                continue
            n, corr = got[region, lag]
            assert n == len(pairs)
            if region == 3:
                assert corr is None
            else:
                assert abs(corr - np.corrcoef(np.array(pairs).T)[0, 1]) < 1e-9
