-- uses: numbered_bars, daily_sentiment
WITH returns AS (
    SELECT symbol, bar_no, daily_return,
           avg(daily_return) OVER (PARTITION BY trade_date) AS market_return
    FROM numbered_bars
    WHERE daily_return IS NOT NULL
), talk AS (
    SELECT symbol, bar_no AS event_no, if(net > 0, 'positive', 'negative') AS mood
    FROM numbered_bars JOIN daily_sentiment ON cashtag = '$' || symbol AND post_day = trade_date
    WHERE n_posts >= 3 AND abs(net) >= 0.5
), fits AS (
    SELECT symbol, event_no, mood, regr_intercept(daily_return, market_return) AS alpha,
           regr_slope(daily_return, market_return) AS beta
    FROM talk JOIN returns USING (symbol)
    WHERE event_no - bar_no BETWEEN 6 AND 125
    GROUP BY ALL
    HAVING count(*) >= 60 AND count(DISTINCT market_return) > 1
), around AS (
    SELECT mood, (bar_no - event_no)::INTEGER AS offset_bars,
           daily_return - alpha - beta * market_return AS abnormal
    FROM fits JOIN returns USING (symbol)
    WHERE abs(bar_no - event_no) <= 5
)
SELECT mood, offset_bars, count(*) AS n_events, avg(abnormal) AS mean_abnormal,
       stddev_samp(abnormal) AS sd_abnormal,
       sum(avg(abnormal)) OVER (PARTITION BY mood ORDER BY offset_bars) AS cumulative_abnormal
FROM around
GROUP BY mood, offset_bars
