-- Expected rows of the prices_as_known query.
WITH versions AS (
    SELECT symbol, CAST(bar_date AT TIME ZONE 'UTC' AS DATE) AS date, landed_at, bar_date,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM bars
),
runs AS (SELECT DISTINCT symbol, date, run_id, logged_at FROM prediction_log),
latest AS (
    SELECT symbol, date, close AS current_close FROM versions
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, bar_date DESC) = 1
),
known AS (
    SELECT r.symbol, r.date, r.run_id, r.logged_at, v.close AS known_close, v.landed_at AS known_landed_at
    FROM runs r LEFT JOIN versions v ON v.symbol = r.symbol AND v.date = r.date AND v.landed_at <= r.logged_at
    QUALIFY row_number() OVER (PARTITION BY r.symbol, r.date, r.run_id ORDER BY v.landed_at DESC NULLS LAST, v.bar_date DESC) = 1
)
SELECT k.symbol, k.date, k.run_id, k.logged_at, k.known_close, k.known_landed_at, l.current_close,
       CAST(k.known_close IS DISTINCT FROM l.current_close AS INTEGER) AS restated
FROM known k LEFT JOIN latest l ON l.symbol = k.symbol AND l.date = k.date
