-- uses: signal_bars
SELECT symbol, bar_no + 1 AS n_bars, trade_date, close_price, ma, momentum, k, rsi, obv, votes,
       signal
FROM indicator_panel JOIN signal_bars USING (symbol, trade_date, close_price, obv)
WHERE next_label IS NULL
