-- uses: indicator_panel
SELECT symbol, trade_date, adj_close, panel.close_price, open_price, panel.prev_close,
       lagged_close, lowest_low, highest_high, ma, volume, obv, rsi, k
FROM indicator_panel AS panel JOIN numbered_bars USING (symbol, trade_date)
WHERE bar_no >= 17
