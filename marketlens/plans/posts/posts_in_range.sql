-- uses: load_post_archive
SELECT entry_id, cashtag, created_at, title, retweet_count, sentiment,
       date_trunc('hour', created_at) AS timeslice
FROM load_post_archive
WHERE cashtag IN (SELECT cashtag FROM watchlist)
  AND created_at >= TIMESTAMP '2017-05-01' AND created_at < TIMESTAMP '2017-05-11'
