-- Expected rows of the align_to_calendar query.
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
SELECT symbol, date, dxy_close, tnx_yield, slv_close FROM aligned
