"""Selections, joins and reports on small cases worked out by hand."""

import datetime as dt
import math

import pytest

from marketsignals.operators import metrics as met
from marketsignals.operators import selection as sel
from marketsignals.operators import sentiment as sent
from marketsignals.plans import ledgers, model
from marketsignals.plans.inputs import Inputs

DAY = dt.date(2024, 1, 1)
FEATURES = "symbol string, date date, target_ret_1d double, vol_20 double, regime_high_vol int, regime_dxy_weak int, regime_fed_easing int, dxy_ret_5d double, tnx_chg_1d double"
LOG = "symbol string, date date, prob_up_5d double, vol_20 double, position double"


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def logged(spark):
    """A calm market: volatility on target and no regime, so that a probability of 0.6 gives half a position."""
    log = [("a", day(0), 0.6, 0.1, 0.4), ("a", day(1), 0.4, 0.1, -0.4), ("a", day(2), 0.51, 0.1, 0.0), ("a", day(3), None, 0.1, None), ("b", day(0), 0.9, 0.1, 1.0)]
    features = [("a", day(n), ret, 0.1, 0, 0, 0, 0.0, 0.0) for n, ret in enumerate([0.02, -0.01, 0.03])] + [("c", day(0), 0.1, 0.1, 0, 0, 0, 0.0, 0.0)]
    return spark.createDataFrame(log, LOG), spark.createDataFrame(features, FEATURES)


def test_only_logged_days_with_a_feature_row_have_outcomes(logged):
    assert sorted((r.date, r.position, r.target_ret_1d) for r in ledgers.outcomes(*logged).collect()) == [(day(0), 0.4, 0.02), (day(1), -0.4, -0.01), (day(2), 0.0, 0.03)]


def test_live_ledger_takes_positions_as_logged(logged):
    found = ledgers.live_ledger_of(*logged).orderBy("date").collect()
    assert [r.turnover for r in found] == pytest.approx([0.4, 0.8, 0.4])
    net = [0.4 * 0.02 - 0.0002, 0.4 * 0.01 - 0.0004, -0.0002]
    assert [r.net_pnl for r in found] == pytest.approx(net)
    assert found[-1].equity == pytest.approx(math.exp(sum(net)))


def test_backtest_sizes_probabilities_anew(logged):
    ledger = ledgers.validation_ledger_of(*logged)
    assert [r.position for r in ledger.orderBy("date").collect()] == pytest.approx([0.5, -0.5, 0.0])
    summary = {r.symbol: r for r in ledgers.summary_of(logged[0], ledger).collect()}
    assert set(summary) == {"a", "b"}
    a, b = summary["a"], summary["b"]
    assert (a.date, a.prob_up_5d, a.position) == (day(3), None, None)
    assert (a.turnover_mean, a.turnover_median, a.turnover_max) == pytest.approx((2 / 3, 0.5, 1.0))
    net = 0.01 - 0.00025 + 0.005 - 0.0005 - 0.00025
    assert a.period_return_pct == pytest.approx(100 * (math.exp(net) - 1))
    assert (b.date, b.position, b.turnover_mean, b.health) == (day(0), 1.0, None, None)


def test_health_needs_a_return(spark):
    rows = [("good", day(i), 1 + i / 10) for i in range(3)] + [("bad", day(i), e) for i, e in enumerate([1.6, 0.8, 1.1])]
    ledger = spark.createDataFrame(rows, "symbol string, date date, equity double")
    found = {r.symbol: r for r in met.strategy_health(ledger).collect()}
    assert (found["good"].period_return_pct, found["good"].max_drawdown, found["good"].health) == (pytest.approx(20), 0, "robust")
    assert (found["bad"].period_return_pct, found["bad"].max_drawdown, found["bad"].health) == (pytest.approx(10), pytest.approx(-0.5), "mixed")


def test_selections(spark):
    rows = spark.createDataFrame([("a", day(0), 1.0), ("a", day(900), None), ("a", day(901), 2.0), ("b", day(0), 3.0)], "symbol string, date date, x double")
    assert {r[:2] for r in sel.trailing_period(rows).collect()} == {("a", day(900)), ("a", day(901)), ("b", day(0))}
    assert {r.x for r in sel.complete_rows(rows, ["x"]).collect()} == {1.0, 2.0, 3.0}


def test_daily_sentiment_of_distinct_articles(spark):
    at = lambda n, hour: dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)
    # articles below are invented for the test
    rows = [(1, 0, "u", at(0, 1), "Gold up", "", 0.5, "s", at(1, 0)), (2, 0, "u", at(0, 1), "Gold up", "", 0.1, "s", at(2, 0)),
            (1, 1, "v", at(0, 23), "Rain", "", 0.3, "s", at(1, 0)), (1, 2, "w", at(1, 0), "Rain", "", None, "s", at(1, 0))]
    articles = spark.createDataFrame(rows, "response_id long, item_index int, url string, published_at timestamp, title string, summary string, overall_sentiment_score double, source string, fetched_at timestamp")
    scores = sent.unique_scores(articles)
    overall = {r.date: tuple(r)[1:] for r in sent.daily_macro_sentiment(scores).collect()}
    assert overall == {day(0): (pytest.approx(0.2), pytest.approx(math.sqrt(0.02)), 2), day(1): (None, None, 0)}
    assert [tuple(r) for r in sent.topic_sentiment(scores).collect()] == [(day(0), 0.1, None, 1)]


def test_price_rows_are_shuffled_once(spark, sf0001):
    plan = Inputs(spark, sf0001).features()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(symbol") == 1
