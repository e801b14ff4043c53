-- Expected rows of the trade_ticket query.
WITH log AS (
    SELECT symbol, date, prob_up_5d, vol_20, position
    FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY logged_at DESC, run_id DESC) = 1
)
SELECT symbol, date, CASE WHEN position IS NULL THEN NULL WHEN abs(position * 100.0) < 0.5 THEN 'NO TRADE'
            WHEN position * 100.0 > 0 THEN 'BUY' ELSE 'SELL' END AS ticket_side, abs(position * 100.0) AS ticket_amount FROM log
