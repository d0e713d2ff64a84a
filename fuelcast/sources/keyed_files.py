"""Read keyed result files back, and check that they hold what was computed.

``write_keyed_text`` saves ``key<TAB>value`` lines in one folder per file key. The lines
don't repeat the file key; it is read from the folder's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def read_keyed_text(spark: SparkSession, path: str, file_key: str, key: str, value: str) -> DataFrame:
    """``file_key`` (bigint, from the folder name), ``key`` (int), ``value`` (double) and the line of every saved line.

    A line that isn't a whole number, a tab and a number has a null key and value.
    """
    lines = spark.read.schema(f"value string, {file_key} bigint").option("recursiveFileLookup", "false").text(path)
    good = F.col("value").rlike(rf"^[+-]?[0-9]+\t{NUMBER}$")
    fields = F.split("value", "\t")
    return lines.select(
        file_key, F.when(good, F.get(fields, 0).try_cast("int")).alias(key),
        F.when(good, F.get(fields, 1).try_cast("double")).alias(value), F.col("value").alias("line"))


def differences(saved: DataFrame, computed: DataFrame, keys: list[str], value: str, tolerance: float = 1e-9) -> DataFrame:
    """What is wrong with ``saved``: the keys, ``problem``, and both values.

    problem   'unreadable' (a saved line without a key), 'missing', 'surplus', 'repeated' or
              'different' (by more than ``tolerance``)
    """
    per_key = saved.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("saved"), F.max(value).alias("_most"))
    want = computed.select(*keys, F.col(value).alias("computed"), F.lit(True).alias("_wanted"))
    same = F.lit(True)
    for k in keys:
        same = same & per_key[k].eqNullSafe(want[k])
    both = per_key.join(want, same, "full_outer")
    far = F.greatest(F.abs(F.col("saved") - F.col("computed")), F.abs(F.col("_most") - F.col("computed"))) > tolerance
    problem = (
        F.when(F.col("_n").isNull(), F.lit("missing"))
        .when(F.col("saved").isNull(), F.lit("unreadable"))
        .when(F.col("_wanted").isNull(), F.lit("surplus"))
        .when(F.col("_n") > 1, F.lit("repeated"))
        .when(far | F.col("computed").isNull(), F.lit("different")))
    return both.select(*[F.coalesce(per_key[k], want[k]).alias(k) for k in keys], problem.alias("problem"), "saved",
                       "computed").filter(F.col("problem").isNotNull())


def require_same(saved: DataFrame, computed: DataFrame, keys: list[str], value: str, named: int = 20) -> None:
    """Raise ValueError if ``saved`` isn't what was computed, with the number of faults and the first ``named`` ones."""
    wrong = differences(saved, computed, keys, value).persist()
    counts = {r["problem"]: r["count"] for r in wrong.groupBy("problem").count().collect()}
    first = wrong.orderBy("problem", *keys).limit(named).collect() if counts else []
    wrong.unpersist()
    if counts:
        told = "; ".join(f"{r['problem']} {', '.join(f'{k}={r[k]}' for k in keys)}: saved {r['saved']}, computed "
                         f"{r['computed']}" for r in first)
        raise ValueError(f"the saved files differ from the results {dict(sorted(counts.items()))}: {told}")
