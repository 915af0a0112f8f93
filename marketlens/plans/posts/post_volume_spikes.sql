-- uses: load_post_archive
WITH hours AS (
    SELECT cashtag, date_trunc('hour', created_at) AS timeslice, count(*) AS n_posts,
           count(*) FILTER (sentiment = 'negative') AS n_negative
    FROM load_post_archive
    WHERE cashtag IS NOT NULL AND created_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT cashtag, timeslice, n_posts,
       (sum(n_posts) OVER (PARTITION BY cashtag ORDER BY timeslice
                           RANGE INTERVAL 24 HOURS PRECEDING) - n_posts)::BIGINT AS n_prior,
       n_negative, 24 * n_posts / nullif(n_prior, 0) AS lift
FROM hours
QUALIFY n_posts >= 3 AND 6 * n_posts > n_prior
