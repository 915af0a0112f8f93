-- uses: numbered_bars
SELECT symbol, trade_date, bar_no::INTEGER AS bar_no, close_price, volume,
       count(*) FILTER (bar_no > 409) OVER (PARTITION BY symbol) AS n_cut
FROM numbered_bars
QUALIFY bar_no BETWEEN 10 AND 409
