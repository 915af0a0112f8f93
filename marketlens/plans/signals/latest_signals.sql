-- uses: price_index
WITH latest AS (
    SELECT symbol, trade_date, close_price, votes, signal
    FROM price_index
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
), turns AS (
    SELECT symbol, max(past.trade_date) AS turned_after,
           arg_max(past.signal, past.trade_date) AS previous_signal
    FROM latest JOIN price_index AS past USING (symbol)
    WHERE past.signal <> latest.signal
    GROUP BY 1
)
SELECT latest.*, count(*) AS n_bars_standing, min(run.trade_date) AS since_date, previous_signal,
       ((SELECT max(trade_date) FROM price_index) - latest.trade_date)::INTEGER AS days_stale
FROM latest
LEFT JOIN turns USING (symbol)
JOIN price_index AS run USING (symbol)
WHERE turned_after IS NULL OR run.trade_date > turned_after
GROUP BY 1, 2, 3, 4, 5, previous_signal
