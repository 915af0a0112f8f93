-- uses: numbered_bars
WITH looked_back AS (
    SELECT *,
           lag(close_price, 10) OVER series AS lagged_close,
           avg(close_price) OVER (series ROWS 9 PRECEDING) AS ma,
           min(low_price) OVER (series ROWS 4 PRECEDING) AS lowest_low,
           max(high_price) OVER (series ROWS 4 PRECEDING) AS highest_high,
           close_price > prev_close AS is_up,
           if(is_up, 1, -1) * coalesce(volume, 0) AS obv_change
    FROM numbered_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
), summed AS (
    SELECT *,
           sum(obv_change) OVER series AS obv,
           sum(if(is_up, close_price, 0)) OVER (series ROWS 8 PRECEDING) AS up_sum,
           sum(if(is_up, 0, close_price)) OVER (series ROWS 8 PRECEDING) AS down_sum
    FROM looked_back
    WHERE bar_no >= 10
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, close_price, prev_close, lagged_close,
       close_price - lagged_close AS momentum, ma, momentum / 10 AS ma_slope,
       lowest_low, highest_high,
       (close_price - lowest_low) / nullif(highest_high - lowest_low, 0) * 100 AS k,
       obv_change, obv::BIGINT AS obv,
       100 * up_sum / (up_sum + nullif(down_sum, 0)) AS rsi
FROM summed
WHERE bar_no >= 11
