-- uses: price_index
WITH days AS (
    SELECT trade_date, count(*) AS n_symbols,
           count(*) FILTER (panel.close_price > prev_close) AS n_up,
           count(*) FILTER (panel.close_price < prev_close) AS n_down,
           count(*) FILTER (panel.close_price = prev_close) AS n_flat,
           count(*) FILTER (signal = 1) AS n_buy,
           count(*) FILTER (signal = -1) AS n_sell,
           avg(rsi) AS mean_rsi
    FROM indicator_panel AS panel JOIN price_index USING (symbol, trade_date)
    GROUP BY 1
)
SELECT *, (sum(n_up - n_down) OVER (ORDER BY trade_date))::BIGINT AS advance_decline
FROM days
