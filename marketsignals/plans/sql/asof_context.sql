-- Expected rows of the asof_context query.
WITH prices AS (
    SELECT DISTINCT symbol, CAST(bar_date AT TIME ZONE 'UTC' AS DATE) AS date FROM bars
    WHERE CAST(bar_date AT TIME ZONE 'UTC' AS DATE) >= DATE '2016-01-04' AND CAST(bar_date AT TIME ZONE 'UTC' AS DATE) < DATE '2026-01-01'
),
quotes AS (
    SELECT CAST(quote_date AT TIME ZONE 'UTC' AS DATE) AS date, adj_close['uup'] AS dxy, close['tnx'] * CAST(0.01 AS DOUBLE) AS tnx, adj_close['slv'] AS slv
    FROM quote_panel
),
dxy AS (SELECT date, dxy AS v FROM quotes WHERE dxy IS NOT NULL AND NOT isnan(dxy)),
tnx AS (SELECT date, tnx AS v FROM quotes WHERE tnx IS NOT NULL AND NOT isnan(tnx)),
slv AS (SELECT date, slv AS v FROM quotes WHERE slv IS NOT NULL AND NOT isnan(slv)),
joined AS (
    SELECT p.symbol, p.date, dxy.v AS dxy_v, p.date - dxy.date AS dxy_a, tnx.v AS tnx_v, p.date - tnx.date AS tnx_a, slv.v AS slv_v, p.date - slv.date AS slv_a
    FROM prices p ASOF LEFT JOIN dxy ON p.date >= dxy.date ASOF LEFT JOIN tnx ON p.date >= tnx.date ASOF LEFT JOIN slv ON p.date >= slv.date
)
SELECT symbol, date,
       CASE WHEN dxy_a <= 5 THEN dxy_v END AS dxy_close, CAST(CASE WHEN dxy_a <= 5 THEN dxy_a END AS INTEGER) AS dxy_age,
       CASE WHEN tnx_a <= 5 THEN tnx_v END AS tnx_yield, CAST(CASE WHEN tnx_a <= 5 THEN tnx_a END AS INTEGER) AS tnx_age,
       CASE WHEN slv_a <= 5 THEN slv_v END AS slv_close, CAST(CASE WHEN slv_a <= 5 THEN slv_a END AS INTEGER) AS slv_age
FROM joined
