-- uses: load_price_bars
WITH steps AS (
    SELECT symbol, trade_date, lag(close_price) OVER series AS prev_close, close_price,
           adj_close / close_price / lag(adj_close / close_price) OVER series AS split_ratio
    FROM load_price_bars
    WHERE adj_close IS NOT NULL
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT * FROM steps
WINDOW along AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY split_ratio NOT BETWEEN 1 / 1.2 AND 1.2
    AND split_ratio * close_price / prev_close BETWEEN 1 / 1.2 AND 1.2
    AND coalesce(lag(split_ratio) OVER along, 1) BETWEEN 1 / 1.2 AND 1.2
    AND coalesce(lead(split_ratio) OVER along, 1) BETWEEN 1 / 1.2 AND 1.2
