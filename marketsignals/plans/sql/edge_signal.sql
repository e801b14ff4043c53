-- Expected rows of the edge_signal query.
WITH log AS (
    SELECT symbol, date, prob_up_5d, vol_20, position
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY logged_at DESC, run_id DESC) = 1
)
SELECT symbol, date, (prob_up_5d - 0.5) AS edge, CASE WHEN prob_up_5d IS NULL THEN NULL WHEN abs((prob_up_5d - 0.5)) < 0.03 THEN 0.0 ELSE CASE WHEN ((prob_up_5d - 0.5) / 0.2) < -1.0 THEN -1.0 WHEN ((prob_up_5d - 0.5) / 0.2) > 1.0 THEN 1.0 ELSE ((prob_up_5d - 0.5) / 0.2) END END AS signal FROM log
