-- uses: posts_with_prices
WITH calls AS (
    SELECT DISTINCT lower(author) AS author, cashtag, post_day, sentiment, next_growth
    FROM posts_with_prices JOIN load_post_archive USING (entry_id, cashtag, post_day)
    WHERE next_growth IS NOT NULL AND author IS NOT NULL AND sentiment IN ('positive', 'negative')
)
SELECT author, count(*) AS n_calls,
       count(*) FILTER (if(sentiment = 'positive', next_growth > 1, next_growth <= 1)) AS n_right,
       count(DISTINCT cashtag) AS n_cashtags, n_right / n_calls AS hit_rate
FROM calls
GROUP BY 1
HAVING n_calls >= 5
