-- uses: signal_bars
SELECT * EXCLUDE (bar_no, adj_close, daily_return, next_label)
         REPLACE (next_label AS label,
                  signal * next_label AS spike,
                  if(signal = next_label, 1, 0) AS correct,
                  if(signal = -next_label, -1, 0) AS error)
FROM signal_bars
WHERE next_label IS NOT NULL
