-- uses: numbered_bars
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_bars,
       coalesce(sum(volume) FILTER (close_price > prev_close), 0)::BIGINT AS up_volume,
       coalesce(sum(volume) FILTER (close_price <= prev_close), 0)::BIGINT AS down_volume,
       up_volume - down_volume AS signed_volume
FROM numbered_bars
WHERE bar_no > 0
GROUP BY 1, 2
