-- uses: numbered_bars
WITH paths AS (
    SELECT symbol, year(trade_date)::INTEGER AS trade_year, trade_date, daily_return,
           avg(daily_return) OVER (PARTITION BY trade_date) AS market_return,
           product(1 + daily_return) OVER (PARTITION BY symbol, trade_year ORDER BY trade_date)
               AS worth
    FROM numbered_bars
    WHERE daily_return IS NOT NULL
), peaks AS (
    SELECT *, max(worth) OVER (PARTITION BY symbol, trade_year ORDER BY trade_date) AS peak
    FROM paths
)
SELECT symbol, trade_year, count(*) AS n_returns, product(1 + daily_return) AS growth,
       stddev_samp(daily_return) * sqrt(252) AS volatility,
       min(worth / greatest(peak, 1)) AS worst_peak_share,
       CASE WHEN count(DISTINCT market_return) > 1
            THEN regr_slope(daily_return, market_return) END AS beta
FROM peaks
GROUP BY 1, 2
