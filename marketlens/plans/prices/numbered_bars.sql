-- Bars with their position in the series and their neighbours' prices.
-- uses: load_price_bars
SELECT *,
       row_number() OVER series - 1 AS bar_no,
       lag(close_price) OVER series AS prev_close,
       lead(close_price) OVER series AS next_close,
       adj_close / lag(adj_close) OVER series - 1 AS daily_return
FROM load_price_bars
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
