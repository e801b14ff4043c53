-- Expected rows of the action_class query.
WITH log AS (
    SELECT symbol, date, prob_up_5d, vol_20, position
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY logged_at DESC, run_id DESC) = 1
)
SELECT symbol, date, CASE WHEN position IS NULL THEN NULL WHEN position > 0.7 THEN 'STRONG LONG' WHEN position > 0.3 THEN 'MODERATE LONG'
            WHEN position > 0.05 THEN 'SMALL LONG' WHEN position > -0.05 THEN 'NEUTRAL'
            WHEN position > -0.3 THEN 'SMALL SHORT' ELSE 'STRONG SHORT' END AS action FROM log
