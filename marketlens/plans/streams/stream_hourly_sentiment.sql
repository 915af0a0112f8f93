-- uses: ingest_post_stream
SELECT cashtag, sentiment, date_trunc('hour', created_at) AS timeslice,
       count(DISTINCT post_id) AS sentiment_count
FROM ingest_post_stream
WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
