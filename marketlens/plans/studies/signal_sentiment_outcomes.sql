-- uses: screened_signals, signal_bars, daily_sentiment
SELECT signal, coalesce(screen, 'unfiled') AS screen,
       coalesce(['negative', 'even', 'positive'][sign(n_positive - n_negative) + 2], 'silent')
           AS mood,
       count(*) AS n_signals, count(DISTINCT symbol) AS n_symbols,
       count(*) FILTER (signal = next_label) AS n_correct, n_correct / n_signals AS hit_rate
FROM screened_signals
JOIN signal_bars USING (symbol, trade_date, signal)
LEFT JOIN daily_sentiment ON cashtag = '$' || symbol AND post_day = trade_date
WHERE next_label IS NOT NULL
GROUP BY 1, 2, 3
