-- uses: cashtag_co_mentions
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS here, unnest([tag_b, tag_a]) AS there
    FROM cashtag_co_mentions
    WHERE n_both >= 2 AND 25 * n_both >= n_a + n_b - n_both
), reachable AS (
    SELECT DISTINCT cashtag, cashtag AS reached FROM post_archive WHERE cashtag IS NOT NULL
    UNION
    SELECT cashtag, there FROM reachable JOIN links ON here = reached
)
SELECT cashtag, min(reached) AS group_tag, count(*) AS group_size
FROM reachable
GROUP BY 1
