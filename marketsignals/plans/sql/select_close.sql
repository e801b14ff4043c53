-- Expected rows of the select_close query.
WITH long AS (
    SELECT 'uup' AS ticker, CAST(quote_date AT TIME ZONE 'UTC' AS DATE) AS date,
           open['uup'] AS open, high['uup'] AS high, low['uup'] AS low, close['uup'] AS close,
           adj_close['uup'] AS adj_close, volume['uup'] AS volume FROM quote_panel
    UNION ALL
    SELECT 'tnx', CAST(quote_date AT TIME ZONE 'UTC' AS DATE),
           open['tnx'], high['tnx'], low['tnx'], close['tnx'], CAST(NULL AS DOUBLE), volume['tnx'] FROM quote_panel
    UNION ALL
    SELECT 'slv', CAST(quote_date AT TIME ZONE 'UTC' AS DATE),
           open['slv'], high['slv'], low['slv'], close['slv'], adj_close['slv'], volume['slv'] FROM quote_panel
)
, picked AS (
SELECT ticker, date, open, high, low, close, adj_close, volume
FROM long
WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
   OR adj_close IS NOT NULL OR volume IS NOT NULL
)
SELECT CASE ticker WHEN 'uup' THEN 'dxy_close' WHEN 'tnx' THEN 'tnx_yield' ELSE 'slv_close' END AS series,
       date,
       CASE WHEN ticker = 'tnx' THEN close * CAST(0.01 AS DOUBLE) ELSE adj_close END AS value
FROM picked
