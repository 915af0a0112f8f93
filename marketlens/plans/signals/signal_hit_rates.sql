-- uses: signal_bars
WITH outcomes AS (
    SELECT symbol, signal, 0 AS horizon, label AS outcome FROM signal_bars
    UNION ALL
    SELECT symbol, signal, 1, next_label FROM signal_bars WHERE next_label IS NOT NULL
)
SELECT symbol, horizon, count(*) AS n_rows,
       count(*) FILTER (signal = 1) AS n_buy,
       count(*) FILTER (signal = -1) AS n_sell,
       count(*) FILTER (signal = outcome) AS n_correct,
       count(*) FILTER (signal = -outcome) AS n_wrong,
       n_correct / nullif(n_correct + n_wrong, 0) AS hit_rate
FROM outcomes
GROUP BY 1, 2
