-- uses: numbered_bars
WITH sums AS (
    SELECT symbol, trade_date,
           sum(greatest(close_price - prev_close, 0)) OVER nine AS gain_sum,
           sum(greatest(prev_close - close_price, 0)) OVER nine AS loss_sum
    FROM numbered_bars
    WINDOW nine AS (PARTITION BY symbol ORDER BY trade_date ROWS 8 PRECEDING)
    QUALIFY bar_no >= 9
)
SELECT *, 100 * gain_sum / (gain_sum + nullif(loss_sum, 0)) AS rsi,
       if(rsi - 50 > 1e-9, 1, 0) AS rsi_vote
FROM sums
