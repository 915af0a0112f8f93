-- The rank-sum form of the area under the ROC curve, with tied values at their mean rank.
-- uses: signal_bars
WITH indicators AS (
    SELECT unnest(['rsi', 'k', 'obv_change', 'momentum', 'votes']) AS indicator
), scores AS (
    SELECT indicator, next_label = 1 AS rose,
           round(CASE indicator WHEN 'rsi' THEN rsi WHEN 'k' THEN k WHEN 'votes' THEN votes
                                WHEN 'obv_change' THEN obv_change
                                ELSE momentum / indicator_panel.lagged_close END, 8) AS score
    FROM indicator_panel JOIN signal_bars USING (symbol, trade_date), indicators
    WHERE next_label IS NOT NULL AND score IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY indicator ORDER BY score)
              + (count(*) OVER (PARTITION BY indicator, score) - 1) / 2 AS mean_rank
    FROM scores
)
SELECT indicator, count(*) FILTER (rose) AS n_rise, count(*) FILTER (NOT rose) AS n_fall,
       (sum(mean_rank) FILTER (rose) - n_rise * (n_rise + 1) / 2) / nullif(n_rise * n_fall, 0)
           AS auc
FROM indicators LEFT JOIN ranked USING (indicator)
GROUP BY 1
