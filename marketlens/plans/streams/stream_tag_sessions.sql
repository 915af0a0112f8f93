-- uses: ingest_post_stream
WITH gaps AS (
    SELECT cashtag, created_at, sentiment,
           created_at - lag(created_at) OVER (PARTITION BY cashtag ORDER BY created_at) AS silence
    FROM ingest_post_stream
    WHERE created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY cashtag ORDER BY created_at) AS session_no
    FROM gaps
)
SELECT cashtag, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n_deliveries,
       count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative
FROM numbered
GROUP BY cashtag, session_no
