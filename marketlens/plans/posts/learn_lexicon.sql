-- uses: last_entries, entry_tokens
WITH totals AS (
    SELECT count(*) FILTER (sentiment = 'positive') AS all_positive,
           count(*) FILTER (sentiment = 'negative') AS all_negative
    FROM last_entries
), words AS (
    SELECT word,
           count(DISTINCT post_id) FILTER (sentiment = 'positive') AS n_positive,
           count(DISTINCT post_id) FILTER (sentiment = 'negative') AS n_negative
    FROM last_entries JOIN entry_tokens USING (entry_id)
    GROUP BY 1
)
SELECT words.*,
       ((n_positive + 1) / (all_positive + 2)) / ((n_negative + 1) / (all_negative + 2)) AS lift,
       greatest(-3, least(3, round(log2(lift))))::INTEGER AS score
FROM words, totals
WHERE n_positive + n_negative >= 10
