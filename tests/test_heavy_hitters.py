"""Heavy hitters meet their error bounds against exact counts, on the shop data and on a made-up skew."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparison import duck
from shoplake.jobs.reports import approx_best_sellers
from shoplake.operators.heavy_hitters import heavy_hitters


def check(got: dict, exact: dict, phi: float, eps: float):
    n = sum(exact.values())
    for item, c in exact.items():
        if c >= phi * n:
            assert item in got, item
    for item, est in got.items():
        c = exact[item]
        assert c >= (phi - eps) * n
        assert c - eps * n <= est <= c + eps * n


def test_best_sellers_bounds(spark, sf01):
    got = {r.product_id: r.est_count for r in approx_best_sellers(spark, sf01).collect()}
    exact = dict(duck(sf01, "SELECT product_id, count(*) FROM fct_prod WHERE event_id = 3 "
                            "AND product_id IS NOT NULL GROUP BY 1"))
    check(got, exact, 0.001, 0.0001)


def test_small_summaries_stay_within_bounds(spark):
    # made-up skew: one hot key, a tail of rare keys, and far more keys than counters
    df = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50_000).alias("k")).repartition(8)
    phi, eps = 0.01, 0.002
    got = {r.k: r.est_count for r in heavy_hitters(df, "k", phi, eps).collect()}
    exact = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    check(got, exact, phi, eps)
    assert 7 in got
