-- Expected rows of the signal_report query.
WITH log AS (
    SELECT symbol, date, prob_up_5d, vol_20, position
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY logged_at DESC, run_id DESC) = 1
)
SELECT symbol, date, prob_up_5d, vol_20, position,
       CASE WHEN prob_up_5d IS NULL THEN NULL WHEN prob_up_5d > 0.70 THEN 'HIGH UPSIDE BIAS'
                WHEN prob_up_5d > 0.60 THEN 'MODERATE UPSIDE BIAS' WHEN prob_up_5d > 0.52 THEN 'SLIGHT UPSIDE EDGE'
                WHEN prob_up_5d > 0.48 THEN 'NEUTRAL / NO EDGE' ELSE 'DOWNSIDE BIAS' END AS conviction,
       CASE WHEN vol_20 IS NULL THEN NULL WHEN vol_20 > 0.20 THEN 'HIGH' WHEN vol_20 > 0.15 THEN 'MODERATE' ELSE 'LOW' END AS vol_class,
       CASE WHEN position IS NULL THEN NULL WHEN position > 0.7 THEN 'STRONG LONG' WHEN position > 0.3 THEN 'MODERATE LONG'
            WHEN position > 0.05 THEN 'SMALL LONG' WHEN position > -0.05 THEN 'NEUTRAL'
            WHEN position > -0.3 THEN 'SMALL SHORT' ELSE 'STRONG SHORT' END AS action,
       CASE WHEN position IS NULL THEN NULL WHEN abs(position * 100.0) < 0.5 THEN 'NO TRADE'
            WHEN position * 100.0 > 0 THEN 'BUY' ELSE 'SELL' END AS ticket_side,
       abs(position * 100.0) AS ticket_amount
FROM log
