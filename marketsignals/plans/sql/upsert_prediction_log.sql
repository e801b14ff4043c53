-- Expected rows of the upsert_prediction_log query.
WITH log AS (
    SELECT symbol, date, prob_up_5d, vol_20, position
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY logged_at DESC, run_id DESC) = 1
)
SELECT symbol, date, prob_up_5d, vol_20, position FROM log
