WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY cashtag) AS n_posts
    FROM (SELECT DISTINCT post_id, cashtag FROM post_archive)
)
SELECT a.cashtag AS tag_a, b.cashtag AS tag_b, count(*) AS n_both, a.n_posts AS n_a,
       b.n_posts AS n_b, n_both / (n_a + n_b - n_both) AS jaccard
FROM tags AS a JOIN tags AS b ON a.post_id = b.post_id AND a.cashtag < b.cashtag
GROUP BY tag_a, tag_b, n_a, n_b
