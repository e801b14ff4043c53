-- Expected rows of the regime_flags query.
WITH prices AS (
    SELECT symbol, date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume
    FROM (SELECT *, CAST(bar_date AT TIME ZONE 'UTC' AS DATE) AS date FROM bars) b
    WHERE date >= DATE '2016-01-04' AND date < DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, bar_date DESC) = 1
),
rets AS (
    SELECT *,
           CASE WHEN (close) / NULLIF(lag(close, 1) OVER w, 0) > 0 THEN ln((close) / NULLIF(lag(close, 1) OVER w, 0)) END AS ret_1d,
           CASE WHEN (close) / NULLIF(lag(close, 5) OVER w, 0) > 0 THEN ln((close) / NULLIF(lag(close, 5) OVER w, 0)) END AS ret_5d,
           CASE WHEN (close) / NULLIF(lag(close, 20) OVER w, 0) > 0 THEN ln((close) / NULLIF(lag(close, 20) OVER w, 0)) END AS ret_20d,
           CASE WHEN (open) / NULLIF(lag(close, 1) OVER w, 0) > 0 THEN ln((open) / NULLIF(lag(close, 1) OVER w, 0)) END AS overnight_ret,
           CASE WHEN (close) / NULLIF(open, 0) > 0 THEN ln((close) / NULLIF(open, 0)) END AS intraday_ret,
           close - lag(close, 1) OVER w AS diff
    FROM prices
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
gains AS (
    SELECT *,
           CASE WHEN diff > 0 THEN diff WHEN diff IS NOT NULL THEN 0.0 END AS gain,
           CASE WHEN diff < 0 THEN -diff WHEN diff IS NOT NULL THEN 0.0 END AS loss
    FROM rets
),
ind AS (
    SELECT *,
           CASE WHEN count(ret_1d) OVER w10 = 10 THEN stddev_samp(ret_1d) OVER w10 END * sqrt(252) AS vol_10,
           CASE WHEN count(ret_1d) OVER w20 = 20 THEN stddev_samp(ret_1d) OVER w20 END * sqrt(252) AS vol_20,
           CASE WHEN count(ret_1d) OVER w60 = 60 THEN stddev_samp(ret_1d) OVER w60 END * sqrt(252) AS vol_60,
           CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_5,
           CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
           CASE WHEN count(close) OVER w60 = 60 THEN avg(close) OVER w60 END AS ma_60,
           100.0 * CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END / NULLIF(CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END + CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END, 0) AS rsi_14,
           CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd_20,
           lead(ret_1d, 1) OVER w AS target_ret_1d,
           CASE WHEN (lead(close, 5) OVER w) / NULLIF(close, 0) > 0 THEN ln((lead(close, 5) OVER w) / NULLIF(close, 0)) END AS target_ret_5d
    FROM gains
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
       w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w60 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
bands AS (
    SELECT *, ma_20 + 2.0 * sd_20 AS bb_upper, ma_20 - 2.0 * sd_20 AS bb_lower FROM ind
),
px AS (
    SELECT *,
           (bb_upper - bb_lower) / NULLIF(ma_20, 0) AS bb_width,
           (close - bb_lower) / NULLIF(bb_upper - bb_lower, 0) AS bb_pct,
           CAST(CASE WHEN target_ret_5d > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_up_5d
    FROM bands
),
ctx AS (
    SELECT CAST(quote_date AT TIME ZONE 'UTC' AS DATE) AS date,
           adj_close['uup'] AS dxy_close,
           close['tnx'] * CAST(0.01 AS DOUBLE) AS tnx_yield,
           adj_close['slv'] AS slv_close
    FROM quote_panel
),
aligned AS (
    SELECT p.symbol, p.date, p.close,
           last_value(c.dxy_close IGNORE NULLS) OVER run AS dxy_close,
           last_value(c.tnx_yield IGNORE NULLS) OVER run AS tnx_yield,
           last_value(c.slv_close IGNORE NULLS) OVER run AS slv_close
    FROM prices p LEFT JOIN ctx c ON p.date = c.date
    WINDOW run AS (PARTITION BY p.symbol ORDER BY p.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
macro AS (
    SELECT *,
           CASE WHEN (dxy_close) / NULLIF(lag(dxy_close, 5) OVER w, 0) > 0 THEN ln((dxy_close) / NULLIF(lag(dxy_close, 5) OVER w, 0)) END AS dxy_ret_5d,
           tnx_yield - lag(tnx_yield, 1) OVER w AS tnx_chg_1d,
           slv_close / NULLIF(close, 0) AS slv_gold_ratio
    FROM aligned
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
macro2 AS (
    SELECT *, slv_gold_ratio - lag(slv_gold_ratio, 1) OVER w AS slv_gold_ratio_chg
    FROM macro
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
lags AS (
    SELECT *,
           lag(dxy_close, 1) OVER w AS dxy_close_lag1, lag(tnx_yield, 1) OVER w AS tnx_yield_lag1,
           lag(slv_gold_ratio, 1) OVER w AS slv_ratio_lag1,
           lag(dxy_close, 3) OVER w AS dxy_close_lag3, lag(tnx_yield, 3) OVER w AS tnx_yield_lag3,
           lag(slv_gold_ratio, 3) OVER w AS slv_ratio_lag3,
           lag(dxy_close, 5) OVER w AS dxy_close_lag5, lag(tnx_yield, 5) OVER w AS tnx_yield_lag5,
           lag(slv_gold_ratio, 5) OVER w AS slv_ratio_lag5,
           CAST(CASE WHEN count(dxy_close) OVER w100 = 100
                      AND max(dxy_close) OVER w100 > min(dxy_close) OVER w100
                      AND dxy_close < avg(dxy_close) OVER w100 THEN 1 ELSE 0 END AS INTEGER) AS regime_dxy_weak,
           CAST(CASE WHEN count(tnx_yield) OVER w21 = 21
                      AND tnx_yield < lag(tnx_yield, 20) OVER w THEN 1 ELSE 0 END AS INTEGER) AS regime_fed_easing
    FROM macro2
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
           w100 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
           w21 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
)
SELECT l.symbol, l.date,
       CAST(CASE WHEN px.vol_20 > median(px.vol_20) OVER (PARTITION BY px.symbol) THEN 1 ELSE 0 END AS INTEGER) AS regime_high_vol,
       l.regime_dxy_weak, l.regime_fed_easing
FROM lags l JOIN px ON l.symbol = px.symbol AND l.date = px.date
