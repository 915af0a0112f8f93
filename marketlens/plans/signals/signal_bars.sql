-- The signal table with each row's bar, and the direction of the bar after it.
-- uses: price_index
SELECT price_index.*, bar_no, adj_close, daily_return,
       CASE WHEN next_close > price_index.close_price THEN 1
            WHEN next_close IS NOT NULL THEN -1 END AS next_label
FROM price_index JOIN numbered_bars USING (symbol, trade_date)
