-- uses: ingest_post_stream
SELECT cashtag, date_trunc('hour', created_at) - to_hours(hours_back) AS span_start,
       span_start + INTERVAL 6 HOURS AS span_end,
       count(DISTINCT post_id) AS n_posts,
       count(DISTINCT post_id) FILTER (sentiment = 'negative') AS n_negative,
       n_negative / n_posts AS negative_share
FROM ingest_post_stream, range(6) AS shifts(hours_back)
WHERE created_at IS NOT NULL
GROUP BY 1, 2
HAVING n_posts >= 3 AND 2 * n_negative > n_posts
