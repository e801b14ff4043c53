"""Edge cases of the operators on small rows built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketsignals.functions import sizing as sz
from marketsignals.operators import context as ctx
from marketsignals.operators import indicators as ind
from marketsignals.operators import ledger as led
from marketsignals.operators import metrics as met
from marketsignals.operators import predictions as pred
from marketsignals.operators import regimes as reg
from marketsignals.operators import selection as sel
from marketsignals.operators import sentiment as sent

D0 = dt.date(2024, 1, 1)


def series(spark, closes, symbol="S", start=D0, extra=None):
    rows = []
    for i, c in enumerate(closes):
        row = {"symbol": symbol, "date": start + dt.timedelta(days=i), "open": c, "close": c}
        if extra:
            row.update({k: v[i] for k, v in extra.items()})
        rows.append(row)
    schema = "symbol string, date date, open double, close double"
    if extra:
        schema += "".join(f", {k} double" for k in extra)
    return spark.createDataFrame(rows, schema)


def col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_rsi_rising_falling_flat(spark):
    up = col(ind.rsi(series(spark, [float(i) for i in range(1, 16)])), "rsi_14")
    down = col(ind.rsi(series(spark, [float(20 - i) for i in range(15)])), "rsi_14")
    flat = col(ind.rsi(series(spark, [5.0] * 15)), "rsi_14")
    assert up[:14] == [None] * 14 and up[14] == 100.0
    assert down[:14] == [None] * 14 and down[14] == 0.0
    assert flat == [None] * 15


def test_rsi_short_window(spark):
    out = col(ind.rsi(series(spark, [10.0, 12.0, 11.0]), window=2, name="r"), "r")
    assert out[:2] == [None, None]
    assert out[2] == pytest.approx(66.666667, rel=1e-6)


def test_bollinger_constant_closes(spark):
    out = ind.bollinger(series(spark, [100.0] * 20)).orderBy("date").collect()[-1]
    assert out["bb_width"] == 0.0 and out["bb_pct"] is None


def test_vol_needs_full_frame(spark):
    closes = [100.0 * math.exp(0.01 * ((i * 7) % 5)) for i in range(61)]
    out = col(ind.realized_vol(ind.log_returns(series(spark, closes), (1,))), "vol_60")
    assert out[:60] == [None] * 60 and out[60] is not None


def test_session_returns_add_up(spark):
    df = series(spark, [10.0, 11.0, 10.5], extra={"o2": [10.0, 10.8, 10.9]})
    df = df.withColumn("open", F.col("o2")).drop("o2")
    out = ind.session_returns(ind.log_returns(df, (1,))).orderBy("date").collect()
    for r in out[1:]:
        assert r["overnight_ret"] + r["intraday_ret"] == pytest.approx(r["ret_1d"], abs=1e-12)


def test_zero_close_gives_null_return(spark):
    out = col(ind.log_returns(series(spark, [10.0, 0.0, 10.0]), (1,)), "ret_1d")
    assert out == [None, None, None]


def test_high_vol_median(spark):
    df = series(spark, [1.0] * 4, extra={"vol_20": [None, 0.1, 0.2, 0.3]})
    assert col(reg.regime_high_vol(df), "regime_high_vol") == [0, 0, 0, 1]


def test_align_uses_exact_dates_then_fills(spark):
    thu = dt.date(2024, 1, 4)
    days = [thu, thu + dt.timedelta(1), thu + dt.timedelta(4), thu + dt.timedelta(5)]
    prices = spark.createDataFrame([("S", d, 1.0) for d in days], "symbol string, date date, close double")
    quotes = spark.createDataFrame(
        [(thu + dt.timedelta(1), 10.0), (thu + dt.timedelta(3), 11.0), (thu + dt.timedelta(5), 12.0)],
        "date date, dxy_close double").withColumns({"tnx_yield": F.lit(None).cast("double"),
                                                     "slv_close": F.lit(None).cast("double")})
    out = col(ctx.align_to_calendar(prices, quotes), "dxy_close")
    assert out == [None, 10.0, 10.0, 12.0]


def test_rolling_sentiment_after_zero_fill(spark):
    prices = series(spark, [1.0] * 5)
    sentiment = spark.createDataFrame([(D0 + dt.timedelta(4), 0.5, None, 1, 0.0, 0.0, 0)],
                                      "date date, macro_sent_mean double, macro_sent_std double, "
                                      "macro_sent_count bigint, gold_sent_mean double, gold_sent_std double, "
                                      "gold_sent_count bigint")
    out = col(sent.rolling_sentiment(sent.join_sentiment(prices, sentiment)), "macro_sent_mean_5d")
    assert out[:4] == [None] * 4 and out[4] == pytest.approx(0.1)


def article_rows(spark, rows):
    return spark.createDataFrame(rows, "response_id long, item_index int, published_at timestamp, title string, "
                                       "summary string, overall_sentiment_score double, source string, url string, "
                                       "fetched_at timestamp")


def test_sentiment_one_off_topic_article(spark):
    t = dt.datetime(2024, 3, 1, 12)
    arts = article_rows(spark, [(1, 0, t, "rates", "bonds", 0.4, None, "u", t)])
    r = sent.sentiment_table(arts).collect()[0]
    assert (r["macro_sent_mean"], r["macro_sent_std"], r["macro_sent_count"]) == (0.4, None, 1)
    assert (r["gold_sent_mean"], r["gold_sent_std"], r["gold_sent_count"]) == (0.0, 0.0, 0)


def test_topic_match_is_substring_and_case_insensitive(spark):
    t = dt.datetime(2024, 3, 1, 12)
    arts = article_rows(spark, [
        (1, 0, t, "GOLD up", "", 0.1, None, "a", t), (1, 1, t, "xauusd", "", 0.1, None, "b", t),
        (1, 2, t, "marigold", "", 0.1, None, "c", t), (1, 3, t, "go", "ld", 0.1, None, "d", t),
        (1, 4, t, "", "", 0.1, None, "e", t)])
    out = [r["is_topic"] for r in sent.tag_topic(arts).orderBy("item_index").collect()]
    assert out == [1, 1, 1, 0, 0]


def test_dedupe_keeps_latest_fetch(spark):
    t = dt.datetime(2024, 3, 1, 12)
    arts = article_rows(spark, [
        (1, 0, t, "a", "", 0.1, None, "u", t), (2, 3, t, "a", "", 0.9, None, "u", t + dt.timedelta(1)),
        (3, 0, t, None, "", 0.2, None, None, t), (4, 0, t, None, "", 0.3, None, None, t)])
    out = {(r["url"], r["title"]): r["overall_sentiment_score"] for r in sent.dedupe_articles(arts).collect()}
    assert out == {("u", "a"): 0.9, (None, None): 0.3}


@pytest.mark.parametrize("prob,vol,flags,expected", [
    (0.52, 0.10, (0, 0, 0, 0.0, 0.0), 0.0),
    (0.53, 0.10, (0, 0, 0, 0.0, 0.0), 0.15),
    (0.47, 0.10, (0, 0, 0, 0.0, 0.0), -0.15),
    (0.9, 0.05, (0, 1, 1, 0.0, 0.0), 1.0),
    (0.3, 0.40, (0, 0, 0, 0.01, 0.01), -0.605),
    (0.9, None, (0, 0, 0, 0.0, 0.0), 0.0),
    (0.9, 0.0, (0, 0, 0, 0.0, 0.0), 0.0),
    (None, 0.1, (1, 1, 1, 1.0, 1.0), None),
    (0.5520384311676025, 0.1804840652697771, (1, 0, 1, 0.0, 0.01), 0.099905309494343),
    (0.37577815850575763, 0.1657428625397622, (1, 0, 0, 0.0, 0.0), -0.26231986015418557),
])
def test_size_position(spark, prob, vol, flags, expected):
    df = spark.createDataFrame([(prob, vol, *flags)], "p double, v double, hv int, weak int, ease int, "
                                                      "dxy double, tnx double")
    got = df.select(sz.size_position("p", "v", "hv", "weak", "ease", "dxy", "tnx").alias("x")).first()["x"]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-9, abs=1e-12)


def ledger_rows(spark):
    rows = [("S", D0 + dt.timedelta(i), p, r) for i, (p, r) in
            enumerate(zip([0.5, 1.0, -0.5, -0.5], [-0.02, 0.01, 0.02, -0.01]))]
    return spark.createDataFrame(rows, "symbol string, date date, position double, target_ret_1d double")


def test_ledger_arithmetic(spark):
    out = led.drawdown(led.account(ledger_rows(spark))).orderBy("date").collect()
    assert [r["turnover"] for r in out] == pytest.approx([0.5, 0.5, 1.5, 0.0])
    assert [r["net_pnl"] for r in out] == pytest.approx([-0.01025, 0.00975, -0.01075, 0.005])
    assert out[-1]["equity"] == pytest.approx(0.993769, abs=1e-6)
    assert out[0]["drawdown"] == 0.0 and all(r["drawdown"] <= 0 for r in out)


def test_ledger_statistics(spark):
    ledger = led.account(ledger_rows(spark))
    v = met.validation_stats(ledger).first()
    assert v["ann_return"] == pytest.approx(-0.325477, abs=1e-6)
    assert v["sharpe"] == pytest.approx(-2.727015, abs=1e-6)
    assert v["max_drawdown"] == pytest.approx(-0.010692, abs=1e-6)
    p = met.pnl_stats(led.scrub_non_finite(ledger)).first()
    assert p["sharpe"] == pytest.approx(-2.361664, abs=1e-6) and p["n_days"] == 4


def test_null_position_propagates(spark):
    rows = [("S", D0, 0.5, 0.01), ("S", D0 + dt.timedelta(1), None, 0.01), ("S", D0 + dt.timedelta(2), 0.2, 0.01)]
    df = spark.createDataFrame(rows, "symbol string, date date, position double, target_ret_1d double")
    out = led.account(df).orderBy("date").collect()
    assert out[1]["turnover"] is None and out[2]["turnover"] is None
    # the row after a null position has a null cost, so its net P&L is null and adds 0
    assert out[2]["net_pnl"] is None
    assert out[2]["equity"] == pytest.approx(math.exp(0.005 - 0.00025))


def test_accuracy_and_auc(spark):
    df = spark.createDataFrame([("S", 0.2, 0), ("S", 0.5, 0), ("S", 0.5, 1), ("S", 0.8, 1)],
                               "symbol string, prob_up_5d double, label int")
    assert met.direction_accuracy(df).first()["accuracy"] == 0.75
    assert met.roc_auc(df).first()["auc"] == 0.875
    one_class = df.where("label = 1")
    assert met.roc_auc(one_class).first()["auc"] is None


def test_quartiles_and_histogram(spark):
    vals = spark.createDataFrame([("S", "x", float(v)) for v in (1, 2, 3, 4)], "symbol string, column_name string, value double")
    r = met.describe(vals).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)
    five = spark.createDataFrame([("S", "x", float(v)) for v in range(5)], "symbol string, column_name string, value double")
    bins = met.histogram(five, bins=2).orderBy("bin").collect()
    assert [b["count"] for b in bins] == [2, 3]
    const = spark.createDataFrame([("S", "x", 1.0)] * 3, "symbol string, column_name string, value double")
    cb = met.histogram(const, bins=50).collect()
    assert len(cb) == 50 and sum(b["count"] for b in cb) == 3


def test_upsert_replaces_and_is_idempotent(spark):
    t = dt.datetime(2025, 1, 1)
    old = spark.createDataFrame([("S", D0, 0.1, 0.1, 0.1, t, 1), ("S", D0 + dt.timedelta(1), 0.2, 0.2, 0.2, t, 1)],
                                pred.LOG_SCHEMA)
    new = spark.createDataFrame([("S", D0 + dt.timedelta(1), 0.9, 0.9, 0.9, t + dt.timedelta(1), 2),
                                 ("S", D0 + dt.timedelta(2), 0.3, 0.3, 0.3, t + dt.timedelta(1), 2)], pred.LOG_SCHEMA)
    once = pred.upsert(old, new)
    twice = pred.upsert(once.select(*pred.LOG_SCHEMA.fieldNames()), new)
    rows = sorted((r["date"], r["prob_up_5d"]) for r in twice.collect())
    assert rows == [(D0, 0.1), (D0 + dt.timedelta(1), 0.9), (D0 + dt.timedelta(2), 0.3)]
    assert sorted(once.collect()) == sorted(twice.collect())


def _pairwise_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    import random
    rng = random.Random(5)
    rows = []
    for sym in ("A", "B", "C", "D"):
        n = rng.randint(1, 40)
        # coarse scores give many ties; symbol D has a single class
        for _ in range(n):
            rows.append((sym, rng.choice([0.1, 0.25, 0.5, 0.75, 0.9]), 1 if sym == "D" else rng.randint(0, 1)))
    df = spark.createDataFrame(rows, "symbol string, prob_up_5d double, label int")
    got = {r["symbol"]: r["auc"] for r in met.roc_auc(df).collect()}
    for sym in ("A", "B", "C", "D"):
        scores = [s for k, s, _ in rows if k == sym]
        labels = [y for k, _, y in rows if k == sym]
        want = _pairwise_auc(scores, labels)
        if want is None:
            assert got.get(sym) is None
        else:
            assert got[sym] == pytest.approx(want, rel=1e-12)


def test_quartiles_and_bins_match_numpy(spark):
    rng = np.random.default_rng(9)
    data = {("A", "x"): rng.normal(size=37), ("A", "y"): rng.exponential(size=8),
            ("B", "x"): rng.uniform(-1, 1, size=101)}
    rows = [(s, c, float(v)) for (s, c), vs in data.items() for v in vs]
    rows.append(("B", "x", None))
    vals = spark.createDataFrame(rows, "symbol string, column_name string, value double")
    desc = {(r["symbol"], r["column_name"]): r for r in met.describe(vals).collect()}
    hist = met.histogram(vals, bins=7).collect()
    for key, vs in data.items():
        r = desc[key]
        assert r["count"] == len(vs)
        assert r["std"] == pytest.approx(np.std(vs, ddof=1), rel=1e-9)
        assert [r["q25"], r["q50"], r["q75"]] == pytest.approx(list(np.percentile(vs, [25, 50, 75])), rel=1e-9)
        got = [h["count"] for h in sorted((h for h in hist if (h["symbol"], h["column_name"]) == key),
                                          key=lambda h: h["bin"])]
        assert got == np.histogram(vs, bins=7)[0].tolist()


def test_running_median_flag_matches_brute_force_and_ignores_later_rows(spark):
    rng = np.random.default_rng(5)
    rows = []
    for symbol, n in (("A", 40), ("B", 7), ("C", 1)):
        for i, x in enumerate(rng.choice([0.1, 0.2, 0.2, 0.3, 0.5, None], n)):
            rows.append((symbol, D0 + dt.timedelta(i), x))
    rows.append(("N", D0, None))
    want = {}
    for symbol, day, x in rows:
        past = [v for s, d, v in rows if s == symbol and d <= day and v is not None]
        want[symbol, day] = int(x is not None and x > np.median(past))
    schema = "symbol string, date date, vol_20 double"

    def flags(some):
        found = reg.regime_high_vol_expanding(spark.createDataFrame(some, schema)).collect()
        return {(r["symbol"], r["date"]): r["regime_high_vol"] for r in found}

    assert flags(rows[::-1]) == want
    early = [r for r in rows if r[1] < D0 + dt.timedelta(20)]
    assert flags(early) == {k: v for k, v in want.items() if k[1] < D0 + dt.timedelta(20)}
    assert flags([]) == {}


def test_head_and_tail_share_one_shuffle_and_overlap_on_short_histories(spark):
    rows = [(s, D0 + dt.timedelta(i)) for s, n in (("A", 12), ("B", 3)) for i in range(n)]
    found = sel.head_tail(spark.createDataFrame(rows, "symbol string, date date"))
    got = {(r["symbol"], r["end"], r["rank"]): (r["date"] - D0).days for r in found.collect()}
    assert got == ({("A", "head", k + 1): k for k in range(5)} | {("A", "tail", k + 1): 11 - k for k in range(5)}
                   | {("B", "head", k + 1): k for k in range(3)} | {("B", "tail", k + 1): 2 - k for k in range(3)})
    assert _exchanges(found) == 1


def test_histogram_reads_and_shuffles_its_input_once(spark):
    vals = spark.createDataFrame([("S", "x", 0.0), ("S", "x", 3.0), ("S", "y", None)],
                                 "symbol string, column_name string, value double")
    found = met.histogram(vals, bins=3)
    assert [(r["bin"], r["count"]) for r in found.orderBy("bin").collect()] == [(1, 1), (2, 0), (3, 1)]
    assert _exchanges(found) == 1


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning")
