WITH counts AS (
    SELECT cashtag, lower(written) AS hashtag, count(DISTINCT post_id) AS n_posts,
           count(DISTINCT post_id) FILTER (sentiment = 'positive') AS n_positive,
           count(DISTINCT post_id) FILTER (sentiment = 'negative') AS n_negative
    FROM (SELECT *, unnest(hashtags) AS written FROM post_archive)
    WHERE cashtag IS NOT NULL AND written <> ''
    GROUP BY 1, 2
)
SELECT cashtag,
       (row_number() OVER (PARTITION BY cashtag ORDER BY n_posts DESC, hashtag))::INTEGER AS place,
       * EXCLUDE (cashtag)
FROM counts
QUALIFY place <= 10
