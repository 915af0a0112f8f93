-- uses: load_post_archive
WITH signed AS (
    SELECT cashtag, post_day, 1 + greatest(coalesce(retweet_count, 0), 0)::DOUBLE AS weight,
           CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS mood
    FROM load_post_archive
    WHERE cashtag IS NOT NULL AND post_day IS NOT NULL
)
SELECT cashtag, post_day, count(*) AS n_posts,
       count(*) FILTER (mood = 1) AS n_positive,
       count(*) FILTER (mood = -1) AS n_negative,
       avg(mood) AS net,
       sum(mood * weight) / sum(weight) AS weighted_net
FROM signed
GROUP BY 1, 2
