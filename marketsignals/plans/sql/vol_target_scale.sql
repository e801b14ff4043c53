-- Expected rows of the vol_target_scale query.
WITH log AS (
    SELECT symbol, date, prob_up_5d, vol_20, position
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY logged_at DESC, run_id DESC) = 1
)
SELECT symbol, date, CASE WHEN vol_20 IS NOT NULL AND NOT isnan(vol_20) AND NOT isinf(vol_20) AND vol_20 > 0 THEN CASE WHEN (0.1 / vol_20) < 0.5 THEN 0.5 WHEN (0.1 / vol_20) > 1.5 THEN 1.5 ELSE (0.1 / vol_20) END ELSE 0.0 END AS scale FROM log
