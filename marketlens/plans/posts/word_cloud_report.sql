-- uses: entry_words, posts_in_range
WITH kept AS (
    SELECT cashtag, sentiment, word, count(*) AS n_uses,
           (row_number() OVER (PARTITION BY cashtag, sentiment ORDER BY n_uses DESC, word))::INTEGER
               AS word_rank
    FROM entry_words
    WHERE sentiment IN ('positive', 'negative')
      AND entry_id IN (SELECT entry_id FROM posts_in_range)
    GROUP BY 1, 2, 3
    QUALIFY word_rank <= 600
)
SELECT *, coalesce(30 + 50 * (n_uses - min(n_uses) OVER cloud)
                        / nullif(max(n_uses) OVER cloud - min(n_uses) OVER cloud, 0), 80) AS weight
FROM kept
WINDOW cloud AS (PARTITION BY cashtag, sentiment)
