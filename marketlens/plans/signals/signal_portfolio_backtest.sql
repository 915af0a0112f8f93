-- uses: signal_bars
WITH days AS (
    SELECT today.trade_date, count(*) AS n_symbols,
           count(*) FILTER (previous.signal = 1) AS n_held,
           1 + coalesce(avg(today.daily_return) FILTER (previous.signal = 1), 0) AS day_growth,
           1 + avg(today.daily_return) AS market_growth
    FROM signal_bars AS today
    JOIN signal_bars AS previous
        ON previous.symbol = today.symbol AND previous.bar_no = today.bar_no - 1
    WHERE today.daily_return IS NOT NULL
    GROUP BY 1
), grown AS (
    SELECT * EXCLUDE (market_growth),
           product(day_growth) OVER (ORDER BY trade_date) AS equity,
           product(market_growth) OVER (ORDER BY trade_date) AS market_equity
    FROM days
)
SELECT *, equity / greatest(1, max(equity) OVER (ORDER BY trade_date)) AS peak_share
FROM grown
