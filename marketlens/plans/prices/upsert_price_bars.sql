-- uses: load_price_bars
SELECT *
FROM load_price_bars
JOIN (
    SELECT symbol, trade_date, min(fetched_at) AS first_fetched_at,
           count(DISTINCT least(greatest(date_trunc('month', fetched_at), DATE '2017-02-01'),
                                DATE '2017-05-01'))::INTEGER AS n_loads
    FROM typed_price_rows
    WHERE accepted
    GROUP BY 1, 2
) USING (symbol, trade_date)
