-- All buys that share their next sell are one trade, which the first of them opens.
-- uses: signal_bars
WITH buys AS (
    SELECT symbol, bar_no,
           min(bar_no) FILTER (signal = -1) OVER (PARTITION BY symbol ORDER BY bar_no DESC)
               AS exit_no,
           max(bar_no) OVER (PARTITION BY symbol) AS last_no
    FROM signal_bars
    QUALIFY signal = 1
), trades AS (
    SELECT symbol, exit_no, last_no, min(bar_no) AS entry_no FROM buys GROUP BY 1, 2, 3
)
SELECT trades.symbol, bought.trade_date AS entry_date, sold.trade_date AS exit_date,
       bought.adj_close AS entry_price, sold.adj_close AS exit_price,
       exit_price / entry_price AS growth,
       coalesce(exit_no, last_no) - entry_no AS n_bars_held
FROM trades
JOIN signal_bars AS bought ON bought.symbol = trades.symbol AND bought.bar_no = entry_no
LEFT JOIN signal_bars AS sold ON sold.symbol = trades.symbol AND sold.bar_no = exit_no
