-- uses: posts_in_range
SELECT cashtag, sentiment, count(*) AS sentiment_count, timeslice
FROM posts_in_range
GROUP BY ALL
