"""Significance of signals under shifts, and classifiers on several signals, against direct versions."""

import datetime as dt
import math
import random

from fuelcast.operators import ml, series


def months(n):
    return [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(n)]


def plain_auc(scores, ups):
    wins = [0.5 if abs(a - b) < 1e-9 else float(a > b) for a, u in zip(scores, ups) if u for b, v in zip(scores, ups) if not v]
    return sum(wins) / len(wins) if wins else None


def test_shift_significance_equals_all_shifts(spark):
    rng = random.Random(3)
    groups = {
        "seasonal": [(math.sin(i / 2) + 1e-12 * rng.random(), int(math.sin(i / 2 + 0.4) > 0)) for i in range(40)],
        "ties": [(float(rng.randrange(3)), rng.randrange(2)) for _ in range(25)],
        "all up": [(float(i), 1) for i in range(4)],
        "none up": [(float(i), 0) for i in range(3)],
        "one": [(1.0, 1)],
    }
    rows = [(g, m, *pair) for g, pairs in groups.items() for m, pair in zip(months(len(pairs)), pairs)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, month date, x double, up int")
    got = {r["g"]: r for r in series.shift_significance(df, ["g"], "month", "x", "up").collect()}
    assert set(got) == set(groups)
    for g, pairs in groups.items():
        scores, ups = [p[0] for p in pairs], [p[1] for p in pairs]
        assert (got[g]["n"], got[g]["n_up"]) == (len(pairs), sum(ups))
        auc = plain_auc(scores, ups)
        if auc is None:
            assert got[g]["auc"] is None and got[g]["p_value"] is None
            continue
        far = [abs(plain_auc(scores, ups[k:] + ups[:k]) - 0.5) >= abs(auc - 0.5) - 1e-9 for k in range(len(ups))]
        assert abs(got[g]["auc"] - auc) < 1e-9 and abs(got[g]["p_value"] - sum(far) / len(far)) < 1e-9


def test_series_auc_ties_near_scores(spark):
    rows = [("a", 0.2, 0), ("a", 0.5, 0), ("a", 0.5 + 1e-12, 1), ("a", 0.9, 1), ("b", 0.3, 1), ("c", None, 1)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    assert {r["g"]: r["auc"] for r in ml.series_auc(df, ["g"]).collect()} == {"a": 0.875, "b": None}
