"""Cross-validated classifiers and AUC for many small studies at once.

Every function takes a long table with ``group_cols`` (one model family per
group, e.g. a region and a feature set), a ``fold`` column 1..k, a 0/1
``label`` and numeric feature columns. A row of fold f is scored by the model
fitted on the other folds of its group.

* Gaussian naive Bayes and logistic regression are computed with grouped
  aggregates: training rows are replicated once per fold they train, folded
  into partial sums map-side, and only per-(group, fold) statistics cross the
  network. All groups and folds are fitted in the same passes.
* Random forests are in ``forest``.
* AUC is the exact rank statistic with half credit for ties.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.operators.ordering import running_sums


def _training_copies(df: DataFrame, fold_col: str, k: int) -> DataFrame:
    """Each row once for every fold f it helps train (f != its own fold), as ``_target``."""
    targets = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f != F.col(fold_col))
    return df.withColumn("_target", F.explode(targets))


# ---------------------------------------------------------------- naive Bayes

def naive_bayes_cv(df: DataFrame, group_cols: list[str], features: list[str], label: str = "label",
                   fold_col: str = "fold", k: int = 5, var_smoothing: float = 1e-9) -> DataFrame:
    """Held-out P(label = 1) under Gaussian naive Bayes fitted on the other folds.

    Per class: prior = class frequency; per feature mean and population
    variance, plus ``var_smoothing`` times the largest per-feature variance of
    all training rows. A class missing from training makes the score the
    other class's indicator. Adds column ``score``.
    """
    train = _training_copies(df, fold_col, k)
    keys = [*group_cols, "_target"]
    per_class = train.groupBy(*keys, label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_mu_{c}") for c in features],
        *[F.var_pop(c).alias(f"_var_{c}") for c in features],
    )
    overall = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n_all"),
        F.greatest(*[F.var_pop(c) for c in features]).alias("_max_var"),
    )
    params = per_class.join(overall, keys)
    jll_terms = []
    for c in features:
        var = F.col(f"_var_{c}") + F.lit(var_smoothing) * F.col("_max_var")
        jll_terms.append(-0.5 * F.log(F.lit(2 * math.pi) * var) - 0.5 * F.pow(F.col(c) - F.col(f"_mu_{c}"), 2) / var)
    cls = params.select(
        *group_cols, F.col("_target").alias(fold_col), F.col(label).alias("_class"),
        F.struct(
            F.log(F.col("_n") / F.col("_n_all")).alias("log_prior"),
            *[F.col(f"_mu_{c}").alias(f"_mu_{c}") for c in features],
            *[(F.col(f"_var_{c}") + F.lit(var_smoothing) * F.col("_max_var")).alias(f"_var_{c}") for c in features],
        ).alias("_p"),
    )
    c0 = cls.filter(F.col("_class") == 0).drop("_class").withColumnRenamed("_p", "_p0")
    c1 = cls.filter(F.col("_class") == 1).drop("_class").withColumnRenamed("_p", "_p1")
    model = c0.join(c1, [*group_cols, fold_col], "full_outer")
    scored = df.join(model, [*group_cols, fold_col], "left")

    def jll(p):
        total = F.col(f"{p}.log_prior")
        for c in features:
            var = F.col(f"{p}._var_{c}")
            total = total - 0.5 * F.log(F.lit(2 * math.pi) * var) - 0.5 * F.pow(F.col(c) - F.col(f"{p}._mu_{c}"), 2) / var
        return total

    diff = jll("_p0") - jll("_p1")
    score = (
        F.when(F.col("_p1").isNull(), F.lit(0.0))
        .when(F.col("_p0").isNull(), F.lit(1.0))
        .otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(F.least(diff, F.lit(700.0)))))
    )
    return scored.withColumn("score", score).drop("_p0", "_p1")


def naive_bayes_rolling(df: DataFrame, group_cols: list[str], month: str, features: list[str], label: str = "label",
                        horizon: int = 1, min_train: int = 1, var_smoothing: float = 1e-9) -> DataFrame:
    """P(label = 1) of each row under Gaussian naive Bayes fitted on what was known in its month.

    A row's label is known ``horizon`` months after its month; rows without a label
    train nothing. The model is that of ``naive_bayes_cv``. Class counts, means and
    variances run along the months of a group, so one pass gives every month's
    model. Adds n_train and score, null below ``min_train`` training rows.
    """
    number = F.year(month) * 12 + F.month(month)
    known = Window.partitionBy(*group_cols).orderBy(number).rangeBetween(Window.unboundedPreceding, -horizon)
    labelled = F.col(label).isNotNull()
    out = df.withColumn("n_train", F.count_if(labelled).over(known))
    widest = F.greatest(*[F.var_pop(F.when(labelled, F.col(c))).over(known) for c in features], F.lit(0.0))
    out = out.withColumn("_widest", widest)

    def likelihood(value: int):
        own = F.col(label) == value
        total = F.log(F.try_divide(F.count_if(own).over(known), F.col("n_train")))
        for c in features:
            x = F.when(own, F.col(c).cast("double"))
            var = F.var_pop(x).over(known) + F.lit(var_smoothing) * F.col("_widest")
            away = F.col(c) - F.avg(x).over(known)
            total = total - 0.5 * F.log(2 * math.pi * var) - 0.5 * F.try_divide(away * away, var)
        return total

    # A class without training rows has a null likelihood and leaves the other one certain.
    out = out.withColumn("_l0", likelihood(0)).withColumn("_l1", likelihood(1))
    score = (
        F.when(F.col("n_train") < min_train, None)
        .when(F.col("_l1").isNull(), F.lit(0.0))
        .when(F.col("_l0").isNull(), F.lit(1.0))
        .otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(F.least(F.col("_l0") - F.col("_l1"), F.lit(700.0))))))
    return out.withColumn("score", score).drop("_widest", "_l0", "_l1")


# --------------------------------------------------------- logistic regression

def logistic_cv(df: DataFrame, group_cols: list[str], features: list[str], label: str = "label",
                fold_col: str = "fold", k: int = 5, l2: float = 1e-4, max_iter: int = 60,
                tol: float = 1e-16) -> DataFrame:
    """Held-out P(label = 1) of logistic models fitted by Newton's method.

    Each (group, fold) minimises mean log loss + ``l2`` * |w|^2 (intercept not
    penalised) on the rows of its other folds. One pass over the training
    copies per iteration computes every model's loss, gradient and Hessian as
    grouped sums; the (d+1)^2 sums per model are solved on the driver, which
    only ever holds one small row per model. A step that raises a model's
    objective is halved. A model is done when another step would lower its
    objective by less than ``tol`` or the last one no longer changed it. If some
    aren't within ``max_iter`` passes, an error names them. Adds column ``score``.
    """
    spark = df.sparkSession
    d = len(features) + 1
    x = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    keys = [*group_cols, "_target"]
    train = _training_copies(df.select(*group_cols, fold_col, label, *features), fold_col, k).select(
        *keys, F.col(label).cast("double").alias("_y"), *[xi.alias(f"_x{i}") for i, xi in enumerate(x)]
    ).persist()
    model_keys = [tuple(r) for r in train.select(*keys).distinct().collect()]
    weights = {m: np.zeros(d) for m in model_keys}
    prev = {m: (math.inf, np.zeros(d), np.zeros(d)) for m in model_keys}
    active = set(model_keys)
    schema = ", ".join(
        [f"`{c}` {t}" for c, t in train.select(*group_cols).dtypes] + ["_target int"] + [f"_w{i} double" for i in range(d)]
    )
    for _ in range(max_iter):
        if not active:
            break
        w_df = spark.createDataFrame([(*m, *[float(v) for v in weights[m]]) for m in active], schema)
        z = sum(F.col(f"_w{i}") * F.col(f"_x{i}") for i in range(d))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        loss = F.when(F.col("_y") > 0.5, F.log1p(F.exp(-z))).otherwise(F.log1p(F.exp(z)))
        rows = train.join(F.broadcast(w_df), keys).select(*keys, "_y", *[f"_x{i}" for i in range(d)],
                                                          p.alias("_p"), loss.alias("_loss"))
        aggs = [F.count(F.lit(1)).alias("_n"), F.sum("_loss").alias("_L")]
        aggs += [F.sum((F.col("_p") - F.col("_y")) * F.col(f"_x{i}")).alias(f"_g{i}") for i in range(d)]
        aggs += [
            F.sum(F.col("_p") * (1 - F.col("_p")) * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_h{i}_{j}")
            for i in range(d) for j in range(i, d)
        ]
        stats = rows.groupBy(*keys).agg(*aggs).collect()
        next_active = set()
        for r in stats:
            m = tuple(r[c] for c in keys)
            w = weights[m]
            n = r["_n"]
            pen = np.full(d, 2 * l2)
            pen[0] = 0.0
            obj = r["_L"] / n + l2 * float(np.dot(w[1:], w[1:]))
            best_obj, best_w, last_step = prev[m]
            if obj > best_obj + 1e-15 and np.any(last_step):
                half = last_step / 2
                weights[m] = best_w + half
                prev[m] = (best_obj, best_w, half)
                if np.max(np.abs(half)) > 1e-10:
                    next_active.add(m)
                else:
                    weights[m] = best_w
                continue
            grad = np.array([r[f"_g{i}"] for i in range(d)]) / n + pen * w
            hess = np.zeros((d, d))
            for i in range(d):
                for j in range(i, d):
                    hess[i, j] = hess[j, i] = r[f"_h{i}_{j}"] / n
            hess += np.diag(pen) + np.eye(d) * 1e-12
            step = -np.linalg.solve(hess, grad)
            prev[m] = (obj, w.copy(), step)
            weights[m] = w + step
            if -grad @ step > tol and abs(best_obj - obj) > 1e-14 * max(1.0, abs(obj)):
                next_active.add(m)
        active = next_active
    train.unpersist()
    if active:
        raise RuntimeError(f"logistic models did not converge in {max_iter} passes: {sorted(active, key=str)}")
    # The best evaluated weights of each model (its last step may not have been evaluated).
    final = spark.createDataFrame(
        [(*m, *[float(v) for v in _best(prev[m], weights[m])]) for m in model_keys], schema
    ) if model_keys else None
    if final is None:
        return df.withColumn("score", F.lit(None).cast("double"))
    final = final.withColumnRenamed("_target", fold_col)
    z = sum(F.col(f"_w{i}") * xi for i, xi in enumerate(x))
    scored = df.join(F.broadcast(final), [*group_cols, fold_col], "left")
    return scored.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).drop(*[f"_w{i}" for i in range(d)])


def _best(prev_entry, current):
    best_obj, best_w, _ = prev_entry
    return best_w if math.isfinite(best_obj) else current


# ------------------------------------------------------------------------ AUC

def auc_by_group(df: DataFrame, group_cols: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group: P(positive scores above negative) with ties counted half.

    Rows are reduced to one row per distinct (group, score) with positive and
    negative counts; the negatives below each score come from a range-
    partitioned running sum. auc is null when a group lacks either class.
    """
    counts = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    run = running_sums(counts, [score], {"_neg_le": F.col("_neg")}, group_cols)
    contrib = F.col("_pos") * (F.col("_neg_le") - F.col("_neg") + F.col("_neg") / 2.0)
    per = run.groupBy(*group_cols).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(contrib).alias("_num")
    )
    return per.select(
        *group_cols, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def series_auc(df: DataFrame, group_cols: list[str], tie: float = 1e-9, score: str = "score", label: str = "label") -> DataFrame:
    """ROC AUC per group, with scores less than ``tie`` apart counted as tied.

    For groups of few rows, such as a series' months: each is ordered in one window.
    For large groups see ``auc_by_group``. auc is null when a group lacks either class.
    """
    group = ", ".join(f"`{c}`" for c in group_cols)
    below = f"count_if(`{label}` = 0) OVER (PARTITION BY {group} ORDER BY `{score}` RANGE BETWEEN UNBOUNDED PRECEDING AND {{}})"
    won = F.expr(f"({below.format(f'{tie}D PRECEDING')} + {below.format(f'{tie}D FOLLOWING')}) / 2D")
    rows = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).select(*group_cols, label, won.alias("_won"))
    pairs = F.count_if(F.col(label) == 1) * F.count_if(F.col(label) == 0)
    return rows.groupBy(*group_cols).agg(F.try_divide(F.sum(F.when(F.col(label) == 1, F.col("_won"))), pairs).alias("auc"))


def fold_auc_with_mean(scores: DataFrame, group_cols: list[str], fold_col: str = "fold") -> DataFrame:
    """AUC per group and fold, plus fold 0 holding the plain mean of the non-null fold AUCs."""
    per_fold = auc_by_group(scores, [*group_cols, fold_col]).select(*group_cols, fold_col, "auc")
    mean = per_fold.groupBy(*group_cols).agg(F.avg("auc").alias("auc")).withColumn(fold_col, F.lit(0))
    return per_fold.unionByName(mean.select(*group_cols, fold_col, "auc"))
