-- uses: signal_bars
WITH grid AS (
    SELECT *
    FROM (VALUES (40), (50), (60)) AS a(rsi_above), (VALUES (20), (50), (80)) AS b(k_above),
         (VALUES (3), (4)) AS c(buy_above), (VALUES (1), (2)) AS d(sell_below)
), tried AS (
    SELECT grid.*, next_label,
           obv_vote + momentum_vote + ma_vote + if(rsi - rsi_above > 1e-9, 1, 0)
               + if(k - k_above > 1e-9, 1, 0) AS n_votes
    FROM indicator_panel JOIN signal_bars USING (symbol, trade_date), grid
    WHERE next_label IS NOT NULL
)
SELECT rsi_above, k_above, buy_above, sell_below,
       count(*) FILTER (n_votes > buy_above) AS n_buy,
       count(*) FILTER (n_votes < sell_below) AS n_sell,
       count(*) FILTER (if(next_label = 1, n_votes > buy_above, n_votes < sell_below)) AS n_correct,
       n_correct / nullif(n_buy + n_sell, 0) AS hit_rate
FROM grid LEFT JOIN tried USING (rsi_above, k_above, buy_above, sell_below)
GROUP BY 1, 2, 3, 4
