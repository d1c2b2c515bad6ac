"""The skew-safe sequence operators agree with plain windows, whatever the bucket sizes."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.operators.sequence import with_previous, with_running_sum, with_runs

ORDER = ["ts", "lat", "k"]


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 5, 13, 5)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        t = None if rnd.random() < 0.05 else base + dt.timedelta(seconds=rnd.randint(0, 7200))
        lat = None if rnd.random() < 0.05 else round(rnd.uniform(52.0, 52.3), 3)
        rows.append((g, t, lat, rnd.randint(0, 3), i))
    rows += [rows[3]] * 4  # copies of one row
    return rows


@pytest.mark.parametrize("bucket_seconds", [300, 60, 1])
def test_previous_matches_window(spark, bucket_seconds):
    df = spark.createDataFrame(_rows(), "g string, ts timestamp, lat double, k int, id int")
    got = with_previous(df, ["g"], ORDER, ["ts", "lat", "k"], bucket_seconds=bucket_seconds,
                        secondary_col="lat")
    w = Window.partitionBy("g").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    exp = df.select("*", *[F.lag(c).over(w).alias("prev_" + c) for c in ["ts", "lat", "k"]])
    cols = ["g", "ts", "lat", "k", "prev_ts", "prev_lat", "prev_k"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == \
        sorted(map(tuple, exp.select(cols).collect()), key=str)


def test_running_sum_matches_window(spark):
    df = spark.createDataFrame(_rows(), "g string, ts timestamp, lat double, k int, id int")
    got = with_running_sum(df, ["g"], ORDER + ["id"], "k", "run", bucket_seconds=60, secondary_col="lat")
    w = (Window.partitionBy("g").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER + ["id"]])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    exp = df.withColumn("run", F.sum("k").over(w))
    assert sorted(map(tuple, got.select("id", "run").collect())) == sorted(map(tuple, exp.select("id", "run").collect()))


def test_exact_quantiles_match_percentile(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.choice([0.0, 0.0, 1.5, rnd.random() * 10])) for g in "abc" for _ in range(301)]
    rows += [("d", 5.0), ("e", 1.0), ("e", 2.0), ("e", None), ("e", float("nan")), ("f", float("inf")), (None, 4.0)]
    rows += [("hot", rnd.gauss(0, 1e6)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q_0_25, r.q_0_5, r.q_0_75)
           for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    exp = {r.g: (r.n, *r.p) for r in df.where("v IS NOT NULL AND NOT isnan(v)").groupBy("g")
           .agg(F.count("*").alias("n"), F.percentile("v", probs).alias("p")).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0]
        assert all(a == b or abs(a - b) < 1e-9 * max(1, abs(b)) for a, b in zip(got[k][1:], exp[k][1:])), k


def test_runs_match_windows(spark):
    df = spark.createDataFrame(_rows(), "g string, ts timestamp, lat double, k int, id int").dropDuplicates(["id"])
    starts = ~F.col("k").eqNullSafe(F.col("prev_k"))
    got = with_runs(df, ["g"], ORDER + ["id"], ["k"], starts, "run", bucket_seconds=60, secondary_col="lat")
    w = Window.partitionBy("g").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER + ["id"]])
    exp = (df.withColumn("prev_k", F.lag("k").over(w)).withColumn("starts", starts.cast("int"))
           .withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    assert got.columns == exp.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)


def _shuffled_rows(df, least):
    """The shuffles of an executed plan that wrote at least so many rows."""
    df.collect()
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        elif kind == "ShuffleExchangeExec" and node.metrics().apply("shuffleRecordsWritten").value() >= least:
            found.append(node.id())
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return found


def test_rows_are_shuffled_once(spark):
    """Steady reports, several an hour: only their buckets' ends go through a second shuffle."""
    base = dt.datetime(2024, 5, 13, 5)
    rows = [(f"v{v}", base + dt.timedelta(seconds=90 * i), 52.0, i % 3, i) for v in range(5) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, ts timestamp, lat double, k int, id int")
    starts = F.col("prev_k").isNull()
    assert len(_shuffled_rows(with_previous(df, ["g"], ORDER, ["ts", "lat", "k"], secondary_col="lat").drop("id"), 1000)) == 1
    assert len(_shuffled_rows(with_runs(df.drop("id"), ["g"], ORDER, ["k"], starts, "run", secondary_col="lat"), 1000)) == 1
