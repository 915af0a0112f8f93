-- uses: mood_bars
SELECT symbol, (other.bar_no - mood_bars.bar_no)::INTEGER AS lead_bars, count(*) AS n_days,
       CASE WHEN count(DISTINCT mood) > 1 AND count(DISTINCT other.daily_return) > 1
            THEN corr(mood, other.daily_return) END AS correlation
FROM mood_bars JOIN numbered_bars AS other USING (symbol)
WHERE abs(lead_bars) <= 1 AND other.daily_return IS NOT NULL
GROUP BY 1, 2
HAVING n_days >= 10
