"""What was known when, and runs of rows that belong together, on small hand-worked cases."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketsignals.operators import bootstrap, episodes
from marketsignals.operators import sentiment as sent
from marketsignals.operators.asof import asof_join
from marketsignals.plans import known
from marketsignals.plans.inputs import Inputs
from marketsignals.sources.news import parse_responses

DAY = dt.date(2024, 3, 1)  # a Friday


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def at(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=n)


def test_asof_join_against_all_pairs(spark):
    made = random.Random(2)
    versions = [(made.choice(["a", "b", None]), made.choice([None, *range(20)]), tie, made.random()) for tie in range(150)]
    rows = [(made.choice(["a", "b", "c", None]), made.randrange(22), i) for i in range(100)]
    found = asof_join(spark.createDataFrame(rows, "key string, t int, id int"), spark.createDataFrame(versions, "key string, t int, tie int, v double"),
                      ["key"], "t", ties=("tie",)).collect()
    assert len(found) == len(rows)
    for row in found:
        earlier = [v for v in versions if v[0] == row.key and v[1] is not None and v[1] <= row.t]
        assert (row.known and tuple(row.known)) == max(earlier, key=lambda v: v[1:3], default=None)


def test_a_later_correction_does_not_change_what_was_known(spark):
    bars = [("a", at(0), 10.0, at(2)), ("a", at(0), 11.0, at(9)), ("a", at(1), math.nan, at(2)), ("A", at(0), 99.0, at(1))]
    log = [("a", DAY, 1, at(8)), ("a", DAY, 1, at(8)), ("a", DAY, 2, at(1)), ("a", day(1), 1, at(3)), ("a", day(4), 1, at(8))]
    found = known.prices_known_to(spark.createDataFrame(log, "symbol string, date date, run_id long, logged_at timestamp"),
                                  spark.createDataFrame(bars, "symbol string, bar_date timestamp, close double, landed_at timestamp"))
    assert sorted((r.date, r.run_id, r.known_close, r.current_close, r.restated) for r in found.collect()) == [
        (DAY, 1, 10.0, 11.0, 1), (DAY, 2, None, 11.0, 1), (day(1), 1, None, None, 0), (day(4), 1, None, None, 0)]


def test_a_sunday_quote_fills_monday_and_old_quotes_are_not_used(spark):
    quotes = [("dxy_close", DAY, 10.0), ("dxy_close", day(2), 11.0), ("tnx_yield", DAY, 0.04), ("tnx_yield", day(3), math.nan), ("slv_close", day(20), 9.0)]
    prices = spark.createDataFrame([("a", day(n)) for n in (3, 5, 6, 8)], "symbol string, date date")
    found = known.with_recent_context(prices, spark.createDataFrame(quotes, "series string, date date, value double"), (DAY, day(30)))
    assert sorted(map(tuple, found.collect())) == [
        ("a", day(3), 11.0, 1, 0.04, 3, None, None), ("a", day(5), 11.0, 3, 0.04, 5, None, None),
        ("a", day(6), 11.0, 4, None, None, None, None), ("a", day(8), None, None, None, None, None, None)]


def test_restated_values(spark):
    schema = "symbol string, date date, x double, n int"
    then = spark.createDataFrame([("a", day(0), 1.0, 1), ("a", day(1), 1e6, 2), ("a", day(2), None, 3), ("b", day(0), 5.0, None)], schema)
    now = spark.createDataFrame([("a", day(0), 1.0 + 1e-10, 1), ("a", day(1), 1e6 + 0.01, 2), ("a", day(2), 0.0, 4), ("c", day(0), math.nan, 0)], schema)
    assert sorted(map(tuple, known.restated_values(then, now, ["x", "n"]).where("not isnan(value_now) or value_now is null").collect())) == [
        ("a", day(1), "x", 1e6, 1e6 + 0.01, 1, 1), ("a", day(2), "n", 3.0, 4.0, 1, 1), ("a", day(2), "x", None, 0.0, 1, 1),
        ("b", day(0), "x", 5.0, None, 1, 0), ("c", day(0), "n", None, 0.0, 0, 1)]
    assert known.restated_values(now, now, ["x", "n"]).isEmpty()


def test_inputs_as_they_had_landed(spark, tmp_path):
    bars = [("a", at(0), 10.0, at(2)), ("a", at(0), 11.0, at(9)), ("a", at(1), 12.0, at(5))]
    news = [(1, at(4), "{}"), (2, at(5), "{}")]
    spark.createDataFrame(bars, "symbol string, bar_date timestamp, close double, landed_at timestamp").write.parquet(f"{tmp_path}/bars.parquet")
    spark.createDataFrame(news, "response_id long, fetched_at timestamp, body string").write.parquet(f"{tmp_path}/news_responses.parquet")
    seen = Inputs(spark, str(tmp_path), landed_before=at(5))
    assert [row.close for row in seen.bars().collect()] == [10.0]
    assert [row.response_id for row in seen.responses().collect()] == [1]
    assert Inputs(spark, str(tmp_path)).bars().count() == 3


def test_late_feeds(spark):
    as_of = dt.date(2026, 1, 1)
    # response bodies below are invented for the test
    body = '{"feed":[{"time_published":"20251227T100000"},{"time_published":"20260103T100000"}]}'
    responses = [(1, at(0), "fresh", body), (2, at(0), None, body), (3, at(0), "late", body.replace("1227", "1224")), (4, at(0), "fresh", '{"Note":"x"}')]
    parsed = parse_responses(spark.createDataFrame(responses, "response_id long, fetched_at timestamp, symbol string, body string"), keep=("symbol",))
    prices = [("fresh", dt.date(2025, 12, 27), 1.0), ("late", dt.date(2025, 12, 26), 1.0), ("late", dt.date(2025, 12, 31), None)]
    log = [("fresh", dt.date(2025, 12, 20)), ("late", dt.date(2025, 12, 20)), ("late", dt.date(2026, 1, 5))]
    found = known.late_feeds(spark.createDataFrame([("gone",), ("fresh",), ("late",)], "symbol string"), spark.createDataFrame(prices, "symbol string, date date, close double"),
                             parsed, spark.createDataFrame(log, "symbol string, date date"), as_of)
    assert sorted(map(tuple, found.collect())) == [
        ("gone", None, None, None, 1, 1, 1), ("late", dt.date(2025, 12, 26), dt.date(2025, 12, 24), dt.date(2025, 12, 20), 1, 1, 0)]


def test_loss_periods(spark):
    equity = {"a": [1.0, 0.9, 0.8, 1.1, 1.0], "b": [1.0, 1.0, 1.2], "c": [1.0, 0.5, 0.5, 0.9]}
    rows = [(s, day(i), e, e / max(es[:i + 1]) - 1) for s, es in equity.items() for i, e in enumerate(es)]
    found = episodes.drawdown_episodes(spark.createDataFrame(rows, "symbol string, date date, equity double, drawdown double"))
    assert sorted((r.symbol, r.peak_date, r.low_date, r.recovery_date, round(r.depth, 6), r.n_rows) for r in found.collect()) == [
        ("a", day(0), day(2), day(3), -0.2, 2), ("a", day(3), day(4), None, -0.090909, 1), ("c", day(0), day(1), None, -0.5, 3)]


def test_bursts_end_after_a_full_gap_and_late_articles_join_them(spark):
    made = random.Random(6)
    times = [at(0, 20), at(1, 1), at(1, 7)]
    many = [at(made.randrange(40), made.randrange(24)) for _ in range(150)]
    for some in (times, many, [*times, at(1, 4)]):
        chains = []
        for t in sorted(some):
            if not chains or t - chains[-1][-1] >= dt.timedelta(hours=6):
                chains.append([])
            chains[-1].append(t)
        rows = spark.createDataFrame([(t, None if i % 3 else float(i)) for i, t in enumerate(some)], "published_at timestamp, overall_sentiment_score double")
        found = episodes.bursts(rows.repartition(3)).orderBy("burst_start").collect()
        assert [(r.burst_start, r.burst_end, r.n_articles) for r in found] == [(c[0], c[-1], len(c)) for c in chains]
    assert found[0].sent_mean == 1.5  # four articles, two of them with a score, 0 and 3


def test_cube_totals_add_up(spark):
    rows = [(s, topic, at(n), score) for (s, topic, n), score in zip(itertools.product(["x", "X", None], [0, 1], [0, 1, 40]), itertools.cycle([1.0, None, 3.0, 5.0]))]
    cube = sent.sentiment_cube(spark.createDataFrame(rows, "source string, is_topic int, published_at timestamp, overall_sentiment_score double")).collect()
    found = {tuple(r[:6]): tuple(r[6:]) for r in cube}
    assert len(found) == len(cube) == (3 + 1) * (2 + 1) * (2 + 1)
    scores = [r[3] for r in rows if r[3] is not None]
    assert found[None, None, None, 1, 1, 1] == (18, 3, pytest.approx(sum(scores) / len(scores)))
    assert found[None, 1, dt.date(2024, 3, 1), 0, 0, 0][:2] == (2, 2) and found[None, 1, dt.date(2024, 3, 1), 1, 0, 0][:2] == (6, 2)


def test_interval_against_written_out_resamples(spark):
    made = np.random.default_rng(1)
    x = made.normal(0.001, 0.01, 130)
    places = np.stack([np.concatenate([(made.integers(130) + np.arange(20)) % 130 for _ in range(7)])[:130] for _ in range(20_000)])
    ratios = x[places].mean(axis=1) / x[places].std(axis=1) * math.sqrt(252)
    low, high = np.quantile(ratios, [0.025, 0.975])
    rows = [("a", day(i), float(v)) for i, v in enumerate(x)] + [("b", day(i), 0.01 * (i % 2)) for i in range(99)] + [("a", day(200), None)]
    ledger = spark.createDataFrame(rows, "symbol string, date date, net_pnl double")
    stats = ledger.groupBy("symbol").agg(F.lit(1.0).alias("sharpe"))
    found = [sorted(bootstrap.sharpe_interval(ledger.repartition(n), stats).collect()) for n in (1, 7)]
    assert found[0] == found[1]
    a, b = found[0]
    assert a.n == 130 and abs(a.low - low) < 0.1 * (high - low) and abs(a.high - high) < 0.1 * (high - low)
    assert (b.n, b.low, b.high) == (99, None, None)
    assert bootstrap.sharpe_ends(np.ones(150), [1]) is None
