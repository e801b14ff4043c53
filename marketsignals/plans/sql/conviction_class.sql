-- Expected rows of the conviction_class query.
WITH log AS (
    SELECT symbol, date, prob_up_5d, vol_20, position
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY logged_at DESC, run_id DESC) = 1
)
SELECT symbol, date, CASE WHEN prob_up_5d IS NULL THEN NULL WHEN prob_up_5d > 0.70 THEN 'HIGH UPSIDE BIAS'
                WHEN prob_up_5d > 0.60 THEN 'MODERATE UPSIDE BIAS' WHEN prob_up_5d > 0.52 THEN 'SLIGHT UPSIDE EDGE'
                WHEN prob_up_5d > 0.48 THEN 'NEUTRAL / NO EDGE' ELSE 'DOWNSIDE BIAS' END AS conviction FROM log
