-- Expected rows of the volatility_class query.
WITH log AS (
    SELECT symbol, date, prob_up_5d, vol_20, position
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY logged_at DESC, run_id DESC) = 1
)
SELECT symbol, date, CASE WHEN vol_20 IS NULL THEN NULL WHEN vol_20 > 0.20 THEN 'HIGH' WHEN vol_20 > 0.15 THEN 'MODERATE' ELSE 'LOW' END AS vol_class FROM log
