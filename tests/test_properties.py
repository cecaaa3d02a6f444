"""Invariants: input order and redelivery don't change the silver tables, the
scalable global rank equals ``rank()``, side counts add up, and the
approximate aggregates keep their stated bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import global_rank
from ledgerlake.plans import audits, gold, silver
from ledgerlake.sources.bronze import read_bronze
from tests.helpers import bag


def _shuffled_with_repeats(df):
    repeats = df.sample(fraction=0.2, seed=3)
    return df.unionByName(repeats).orderBy(F.rand(5)).repartition(7)


def test_silver_ignores_order_and_repeats(spark, data_root):
    b = read_bronze(spark, f"{data_root}/odd")
    for fn, df in ((silver.silver_trades, b.trades), (silver.silver_positions, b.positions),
                   (silver.silver_accounts, b.accounts)):
        assert bag(fn(df).collect()) == bag(fn(_shuffled_with_repeats(df)).collect())


def test_global_rank_equals_rank(spark):
    rows = [(i, v) for i, v in enumerate([5, 3, None, 5, 1, None, 9, 3, 3, 0])]
    df = spark.createDataFrame(rows, "id long, score long")
    ours = {r.id: r.r for r in global_rank(df, "score", "r").collect()}
    ref = {r.id: r.r for r in df.withColumn(
        "r", F.rank().over(Window.orderBy(F.col("score").desc_nulls_last()))).collect()}
    assert ours == ref


def test_side_counts_add_up(spark, data_root):
    b = read_bronze(spark, f"{data_root}/odd")
    act = gold.trading_activity(silver.silver_trades(b.trades), silver.silver_accounts(b.accounts))
    assert act.filter(F.col("total_buys") + F.col("total_sells") > F.col("total_trades")).count() == 0


def test_percentiles_within_rank_error(spark, data_root):
    trades = silver.silver_trades(read_bronze(spark, f"{data_root}/sf0.01").trades)
    got = {r.ticker: r for r in audits.trade_value_percentiles(trades).collect()}
    values = defaultdict(list)
    for r in trades.filter("quantity IS NOT NULL AND price IS NOT NULL").select(
            "ticker", F.round(F.col("quantity") * F.col("price"), 2).alias("v")).collect():
        values[r.ticker].append(r.v)
    for ticker, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[ticker].trades == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[ticker][col]]
            assert ranks, (ticker, col)
            if n <= 100:
                assert vs[target - 1] == got[ticker][col]
            else:
                assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_daily_active_accounts_within_five_percent(spark, data_root):
    trades = silver.silver_trades(read_bronze(spark, f"{data_root}/sf0.01").trades)
    exact = {r.d: r.n for r in trades.filter("account_id IS NOT NULL AND traded_at IS NOT NULL")
             .groupBy(F.to_date("traded_at").alias("d"))
             .agg(F.count_distinct("account_id").alias("n")).collect()}
    got = {r.trade_date: r.approx_accounts for r in audits.daily_active_accounts(trades).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)



@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=40))
def test_global_rank_equals_rank_on_generated_scores(spark, scores):
    df = spark.createDataFrame(list(enumerate(scores)), "id long, score long")
    ours = {r.id: r.r for r in global_rank(df, "score", "r").collect()}
    ref = {r.id: r.r for r in df.withColumn(
        "r", F.rank().over(Window.orderBy(F.col("score").desc_nulls_last()))).collect()}
    assert ours == ref
