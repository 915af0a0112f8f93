-- uses: load_price_bars
SELECT symbol, period, date_trunc(period, trade_date)::DATE AS period_start, count(*) AS n_bars,
       first(open_price ORDER BY trade_date) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price,
       min(low_price) AS low_price,
       last(close_price ORDER BY trade_date) AS close_price,
       last(adj_close ORDER BY trade_date) FILTER (adj_close IS NOT NULL) AS adj_close,
       sum(volume)::BIGINT AS volume
FROM load_price_bars, (VALUES ('week'), ('month')) AS periods(period)
GROUP BY 1, 2, 3
