"""Performance reports on small ledgers worked out by hand."""

import datetime as dt
import math
from statistics import mean, pstdev

import pytest

from marketsignals.operators.ledger import account
from marketsignals.operators.metrics import validation_stats
from marketsignals.plans import performance as perf
from marketsignals.plans.signals import sized

DAY = dt.date(2024, 1, 1)


def days(n):
    return [DAY + dt.timedelta(days=i) for i in range(n)]


def test_trailing_sharpe_starts_with_a_full_frame(spark):
    pnl, held = [0.01, -0.02, 0.03, None, 0.02], [1.0, 1.0, 0.0, None, 0.5]
    ledger = spark.createDataFrame([("a", *row) for row in zip(days(5), pnl, held)], "symbol string, date date, net_pnl double, position double")
    found = perf.rolling_sharpe_of(ledger, 3).orderBy("date").collect()
    assert [row.sharpe_3 for row in found[:2]] == [None, None]
    assert found[2].sharpe_3 == pytest.approx(mean(pnl[:3]) / pstdev(pnl[:3]) * math.sqrt(252))
    assert [row.hit_rate_3 for row in found] == [None, None, 0.5, 0.0, 1.0]


def test_parts_of_a_position_add_up(spark):
    log = spark.createDataFrame([("a", DAY, 0.6, 0.2, 0.175), ("b", DAY, None, 0.2, None)], "symbol string, date date, prob_up_5d double, vol_20 double, position double")
    features = spark.createDataFrame([(s, DAY, 0.01, 1, 0, 0, 0.0, 0.0) for s in "ab"], "symbol string, date date, target_ret_1d double, regime_high_vol int, "
                                     "regime_dxy_weak int, regime_fed_easing int, dxy_ret_5d double, tnx_chg_1d double")
    one, none = sorted(perf.attribution_of(log, features).collect())
    assert one[2:] == pytest.approx((0.005, -0.0025, -0.00075, 0.0, -0.0000875, 0.0016625))
    assert none[2:] == (None,) * 6


def test_book_spreads_capital_over_usable_instruments(spark):
    rows = [("a", days(3)[0], 0.02), ("b", days(3)[0], -0.01), ("a", days(3)[1], None), ("a", days(3)[2], -0.1), ("b", days(3)[2], math.nan)]
    live = spark.createDataFrame([(*row, row[2], 0.0) for row in rows], "symbol string, date date, net_pnl double, gross_pnl double, trading_cost double")
    found = perf.portfolio_of(live).orderBy("date").collect()
    assert [row.n_instruments for row in found] == [2, 0, 1]
    assert found[0].equity == found[1].equity == pytest.approx(math.exp(0.005))
    assert (found[1].net_pnl, found[2].drawdown) == (None, pytest.approx(math.exp(-0.1) - 1))


def test_calibration_counts_each_class(spark):
    rows = [(0.61, 1, 0.02), (0.65, 0, -0.01), (0.5, 0, 0.0)]
    found = {row.conviction: row[1:] for row in perf.calibration_of(spark.createDataFrame(rows, "prob_up_5d double, label int, target_ret_5d double")).collect()}
    assert found["MODERATE UPSIDE BIAS"] == pytest.approx((2, 0.63, 0.5, 0.005))
    assert found["NEUTRAL / NO EDGE"] == (1, 0.5, 0.0, 0.0)


def test_equal_values_share_their_rank(spark):
    rows = [("a", x, 1.0, y) for x, y in zip((1.0, 2.0, 2.0, 4.0, None), (0.01, 0.03, 0.02, 0.04, -9.0))]
    found = {row.feature: row for row in perf.rank_correlation_of(spark.createDataFrame(rows, "symbol string, x double, y double, target_ret_5d double"), ["x", "y"]).collect()}
    assert (found["x"].n, found["x"].rank_corr) == (4, pytest.approx(0.948683, abs=1e-6))
    assert (found["y"].n, found["y"].rank_corr) == (5, None)


def test_sweep_repeats_the_backtest_with_other_constants(spark):
    probs = [0.52, 0.6, 0.46, None, 0.71, 0.3, 0.535, 0.5]
    returns = [0.01, -0.02, 0.03, 0.01, None, 0.02, 0.004, -0.01]
    rows = [(s, day, prob, ret, vol, i % 2, 0, 1, 0.01, -0.01) for s, vol in (("a", 0.12), ("b", 0.4)) for i, (day, prob, ret) in enumerate(zip(days(8), probs, returns))]
    rows.append(("idle", DAY, 0.5, 0.01, 0.2, 0, 0, 0, 0.0, 0.0))
    inputs = spark.createDataFrame(rows, "symbol string, date date, prob_up_5d double, target_ret_1d double, vol_20 double, regime_high_vol int, "
                                   "regime_dxy_weak int, regime_fed_easing int, dxy_ret_5d double, tnx_chg_1d double").repartition(3)
    found = {tuple(row[:4]): row for row in perf.sweep_of(inputs).collect()}
    assert len(found) == 3 * 18
    production = validation_stats(account(sized(inputs))).collect()
    assert {row.symbol for row in production} == {"a", "b"}
    for row in production:
        same = found[row.symbol, 0.03, 0.10, 0.0005]
        assert (same.n, same.ann_return, same.sharpe, same.max_drawdown) == pytest.approx(row[1:])
    for (symbol, edge, vol, rate), row in found.items():
        cheap = found[symbol, edge, vol, 0.0005]
        assert row.turnover_mean == cheap.turnover_mean
        assert symbol == "idle" or row.ann_return <= cheap.ann_return
    assert found["idle", 0.01, 0.05, 0.001][4:] == (1, 0.0, None, None, None)
    # By hand: 0.52 leaves only the narrowest dead zone. Its signal is 0.1, its scale 0.1 / 0.12, its tilt 1.1 * 0.9 as yields fall and the dollar rises.
    first = perf.sweep_of(inputs.where("symbol = 'a'").orderBy("date").limit(1)).where("target_vol = 0.1 and cost_rate = 0.001")
    assert [row.turnover_mean for row in first.orderBy("min_edge").collect()] == pytest.approx([0.1 * 0.1 / 0.12 * 1.1 * 0.9, 0.0, 0.0])
