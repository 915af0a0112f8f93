-- uses: load_price_bars
WITH steps AS (
    SELECT symbol, trade_date AS from_date,
           lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS to_date
    FROM load_price_bars
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_missing
FROM steps
JOIN (SELECT DISTINCT trade_date FROM load_price_bars)
    ON trade_date > from_date AND trade_date < to_date
GROUP BY symbol, from_date
