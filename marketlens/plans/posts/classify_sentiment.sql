-- uses: entry_tokens
WITH sums AS (
    SELECT entry_id, count(score) AS n_matches, coalesce(sum(score), 0)::BIGINT AS score
    FROM post_archive
    LEFT JOIN (SELECT * FROM entry_tokens JOIN lexicon USING (word)) USING (entry_id)
    GROUP BY 1
)
SELECT *, ['negative', 'neutral', 'positive'][sign(score) + 2] AS sentiment
FROM sums
