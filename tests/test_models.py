"""Panel recoding and joins, fold assignment, AUC and the cross-validated models."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from fuelcast.operators import ml
from fuelcast.operators.forest import forest_cv


def _waves(spark, rows):
    return spark.createDataFrame(rows, "unit_id long, seq long, env int, region int, age_code int, weight_k double, "
                                       "built_code int, units_code int")


def test_auc_example_ties_and_laws(spark):
    df = spark.createDataFrame([(0, 0.2, 0), (0, 0.5, 0), (0, 0.5, 1), (0, 0.9, 1), (1, 0.3, 1)],
                               "g int, score double, label int")
    got = {r.g: r for r in ml.auc_by_group(df, ["g"]).collect()}
    assert got[0].auc == 0.875 and got[1].auc is None
    neg = ml.auc_by_group(df.withColumn("score", -F.col("score")), ["g"]).filter("g = 0").first().auc
    assert abs(neg - 0.125) < 1e-12


def _random_table(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.integers(0, 5, size=n).astype(float)
    y = ((x1 + 0.5 * x2 + rng.normal(size=n)) > 1).astype(int)
    fold = np.arange(n) % 5 + 1
    grp = np.arange(n) % 2
    rows = [(int(g), int(f), int(l), float(a), float(b)) for g, f, l, a, b in zip(grp, fold, y, x1, x2)]
    return spark.createDataFrame(rows, "g int, fold int, label int, x1 double, x2 double"), rows


def test_naive_bayes_matches_numpy(spark):
    df, rows = _random_table(spark)
    got = {(r.g, r.x1): r.score for r in ml.naive_bayes_cv(df, ["g"], ["x1", "x2"]).collect()}
    arr = np.array([(g, f, l, a, b) for g, f, l, a, b in rows])
    for g in (0, 1):
        for f in range(1, 6):
            tr = arr[(arr[:, 0] == g) & (arr[:, 1] != f)]
            te = arr[(arr[:, 0] == g) & (arr[:, 1] == f)]
            X, y = tr[:, 3:], tr[:, 2]
            eps = 1e-9 * X.var(axis=0).max()
            jll = []
            for c in (0, 1):
                Xc = X[y == c]
                var = Xc.var(axis=0) + eps
                jll.append(math.log(len(Xc) / len(X)) - 0.5 * np.log(2 * np.pi * var).sum()
                           - 0.5 * ((te[:, 3:] - Xc.mean(axis=0)) ** 2 / var).sum(axis=1))
            p1 = 1 / (1 + np.exp(jll[0] - jll[1]))
            for row, p in zip(te, p1):
                assert abs(got[(int(row[0]), row[3])] - p) < 1e-9


def test_logistic_reaches_the_optimum(spark):
    df, rows = _random_table(spark)
    got = {(r.g, r.x1): r.score for r in ml.logistic_cv(df, ["g"], ["x1", "x2"], l2=1e-4).collect()}
    arr = np.array(rows)
    for g in (0, 1):
        for f in range(1, 6):
            tr = arr[(arr[:, 0] == g) & (arr[:, 1] != f)]
            te = arr[(arr[:, 0] == g) & (arr[:, 1] == f)]
            X = np.hstack([np.ones((len(tr), 1)), tr[:, 3:]])
            y = tr[:, 2]
            w = np.zeros(3)
            for _ in range(100):
                p = 1 / (1 + np.exp(-X @ w))
                grad = X.T @ (p - y) / len(y) + 2e-4 * np.r_[0, w[1:]]
                hess = (X * (p * (1 - p))[:, None]).T @ X / len(y) + np.diag([0, 2e-4, 2e-4])
                w -= np.linalg.solve(hess, grad)
            pt = 1 / (1 + np.exp(-(np.hstack([np.ones((len(te), 1)), te[:, 3:]]) @ w)))
            for row, p in zip(te, pt):
                assert abs(got[(int(row[0]), row[3])] - p) < 1e-7


def test_forest_is_seeded_and_separates(spark):
    rows = [(0, i % 5 + 1, int(i % 3 == 0), float(i % 3), float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, fold int, label int, x1 double, x2 double")
    a = forest_cv(df, ["g"], ["x1", "x2"], seed=5).orderBy("fold", "x1", "x2").collect()
    b = forest_cv(df, ["g"], ["x1", "x2"], seed=5).orderBy("fold", "x1", "x2").collect()
    assert [r.score for r in a] == [r.score for r in b]
    aucs = ml.auc_by_group(forest_cv(df, ["g"], ["x1", "x2"]), ["fold"]).collect()
    assert all(r.auc >= 0.99 for r in aucs)


def test_auc_is_exact_on_many_rows(spark):
    scores = spark.range(0, 200_000, 1, 16).select(
        F.lit("a").alias("g"), (F.col("id") * 7919 % 200_003 / 7).alias("score"),
        (F.hash("id") % 1000 + F.col("id") * 7919 % 200_003 / 200 > 500).cast("int").alias("label"))
    rows = scores.toPandas().sort_values("score")
    negatives = (rows["label"] == 0).cumsum()[rows["label"] == 1].sum()
    want = negatives / ((rows["label"] == 1).sum() * (rows["label"] == 0).sum())
    assert math.isclose(ml.auc_by_group(scores, ["g"]).first()["auc"], want, rel_tol=1e-12)


def test_forests_of_all_groups_grow_together(spark):
    """One group needs two cuts in a row, one has a constant label, one only constant features and one a single fold."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        a, b, noise = rng.normal(size=3).tolist()
        rows.append((0, i % 5 + 1, int((a > 0) != (b > 0.5)), a, b, noise))
        rows.append((1, i % 5 + 1, 1, a, b, noise))
        rows.append((2, i % 5 + 1, int(i % 4 == 0), 0.0, 0.0, 0.0))
    rows.append((3, 2, 1, 0.0, 0.0, 0.0))
    df = spark.createDataFrame(rows, "g int, fold int, label int, a double, b double, noise double")
    scored = forest_cv(df.repartition(7), ["g"], ["a", "b", "noise"]).toPandas()
    assert len(scored) == len(rows)
    own = scored[scored["g"] == 0]
    assert ((own["score"] > 0.5) == (own["label"] == 1)).mean() > 0.9
    assert (scored[scored["g"] == 1]["score"] == 1).all()
    assert scored[scored["g"] == 2].groupby("fold")["score"].agg(["min", "max", "mean"]).eval("min == max and 0.1 < mean < 0.4").all()
    assert scored[scored["g"] == 3]["score"].isna().all()


def test_rolling_naive_bayes_equals_a_fresh_fit_per_month(spark):
    rng = np.random.default_rng(6)
    months = [(2000 + m // 12, m % 12 + 1) for m in range(40) if m not in (7, 8, 20)]
    rows = [(g, dt.date(y, m, 1), float(y), rng.normal(), None if rng.random() < 0.1 else int(rng.random() < 0.5 if g else 1))
            for g in (0, 1) for y, m in months]
    schema = "g int, month date, year double, x double, label int"

    def scores(some):
        frame = ml.naive_bayes_rolling(spark.createDataFrame(some, schema), ["g"], "month", ["year", "x"], horizon=2, min_train=3)
        return {(r["g"], r["month"]): (r["n_train"], r["score"]) for r in frame.collect()}

    got = scores(rows)
    for g, month, *own, _ in rows:
        known = [r for r in rows if r[0] == g and r[4] is not None
                 and (month.year - r[1].year) * 12 + month.month - r[1].month >= 2]
        n, score = got[g, month]
        assert n == len(known)
        if n < 3:
            assert score is None
            continue
        x, y = np.array([r[2:4] for r in known]), np.array([r[4] for r in known])
        like = {}
        for c in set(y):
            var = x[y == c].var(axis=0) + 1e-9 * x.var(axis=0).max()
            like[c] = math.log((y == c).mean()) - 0.5 * (np.log(2 * math.pi * var) + (own - x[y == c].mean(axis=0)) ** 2 / var).sum()
        want = {(0,): 0.0, (1,): 1.0}.get(tuple(like)) if len(like) == 1 else 1 / (1 + math.exp(min(700, like[0] - like[1])))
        assert abs(score - want) < 1e-6
    early = [r for r in rows if r[1] < dt.date(2002, 3, 1)]
    assert all(got[k] == (n, s) or abs(got[k][1] - s) < 1e-12 for k, (n, s) in scores(early).items())
