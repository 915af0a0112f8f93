-- uses: training_table
SELECT symbol, trade_date, close_price AS label,
       [adj_close / 10, open_price / 10, prev_close / 10, lagged_close / 10, lowest_low / 10,
        highest_high / 10, ma / 10, volume / 1e6, obv / 1e7, rsi / 10, k / 10] AS features
FROM training_table
WHERE COLUMNS(*) IS NOT NULL
