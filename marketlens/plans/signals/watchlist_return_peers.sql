-- uses: numbered_bars
WITH candidates AS (
    SELECT own.symbol, other.symbol AS peer, count(*) AS n_days,
           corr(own.daily_return, other.daily_return) AS correlation
    FROM numbered_bars AS own JOIN numbered_bars AS other USING (trade_date)
    WHERE '$' || own.symbol IN (SELECT cashtag FROM watchlist) AND own.symbol <> other.symbol
      AND own.daily_return IS NOT NULL AND other.daily_return IS NOT NULL
    GROUP BY 1, 2
    HAVING n_days >= 60 AND min(own.daily_return) < max(own.daily_return)
       AND min(other.daily_return) < max(other.daily_return)
)
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INTEGER
           AS place,
       peer, n_days, correlation
FROM candidates
QUALIFY place <= 5
